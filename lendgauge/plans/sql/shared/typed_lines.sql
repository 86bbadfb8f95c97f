WITH trimmed AS (
    SELECT
        * EXCLUDE (
            address_state, application_type, emp_length, emp_title, grade, home_ownership,
            loan_status, purpose, sub_grade, term, verification_status,
            issue_date, last_credit_pull_date, last_payment_date, next_payment_date
        ),
        regexp_replace(
            COLUMNS([
                'address_state', 'application_type', 'emp_length', 'emp_title', 'grade',
                'home_ownership', 'loan_status', 'purpose', 'sub_grade', 'term',
                'verification_status',
                'issue_date', 'last_credit_pull_date', 'last_payment_date', 'next_payment_date'
            ]),
            '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'
        )
    FROM judged_lines
)
SELECT
    * EXCLUDE (issue_date, last_credit_pull_date, last_payment_date, next_payment_date),
    CASE
        WHEN contains(COLUMNS('_date$'), '0000') THEN NULL
        WHEN regexp_full_match(COLUMNS('_date$'), '\d\d?[-/]\d\d?[-/]\d{4}')
            THEN try_strptime(replace(COLUMNS('_date$'), '/', '-'), '%d-%m-%Y')::DATE
        WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}[-/]\d\d[-/]\d\d')
            THEN try_strptime(replace(COLUMNS('_date$'), '/', '-'), '%Y-%m-%d')::DATE
    END
FROM trimmed
