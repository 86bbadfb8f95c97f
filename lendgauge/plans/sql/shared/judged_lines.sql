WITH named AS (
    SELECT
        *,
        fields[list_position(header, 'id')] AS id,
        fields[list_position(header, 'address_state')] AS address_state,
        fields[list_position(header, 'application_type')] AS application_type,
        fields[list_position(header, 'emp_length')] AS emp_length,
        fields[list_position(header, 'emp_title')] AS emp_title,
        fields[list_position(header, 'grade')] AS grade,
        fields[list_position(header, 'home_ownership')] AS home_ownership,
        fields[list_position(header, 'issue_date')] AS issue_date,
        fields[list_position(header, 'last_credit_pull_date')] AS last_credit_pull_date,
        fields[list_position(header, 'last_payment_date')] AS last_payment_date,
        fields[list_position(header, 'loan_status')] AS loan_status,
        fields[list_position(header, 'next_payment_date')] AS next_payment_date,
        fields[list_position(header, 'member_id')] AS member_id,
        fields[list_position(header, 'purpose')] AS purpose,
        fields[list_position(header, 'sub_grade')] AS sub_grade,
        fields[list_position(header, 'term')] AS term,
        fields[list_position(header, 'verification_status')] AS verification_status,
        fields[list_position(header, 'annual_income')] AS annual_income,
        fields[list_position(header, 'dti')] AS dti,
        fields[list_position(header, 'installment')] AS installment,
        fields[list_position(header, 'int_rate')] AS int_rate,
        fields[list_position(header, 'loan_amount')] AS loan_amount,
        fields[list_position(header, 'total_acc')] AS total_acc,
        fields[list_position(header, 'total_payment')] AS total_payment
    FROM split_lines
)
SELECT
    *,
    CASE
        WHEN header IS NULL OR NOT list_has_all(header, [
                'id', 'address_state', 'application_type', 'emp_length', 'emp_title', 'grade',
                'home_ownership', 'issue_date', 'last_credit_pull_date', 'last_payment_date',
                'loan_status', 'next_payment_date', 'member_id', 'purpose', 'sub_grade', 'term',
                'verification_status', 'annual_income', 'dti', 'installment', 'int_rate',
                'loan_amount', 'total_acc', 'total_payment'
            ]) THEN 'missing_columns'
        WHEN len(fields) != len(header) THEN 'field_count'
        WHEN id IS NULL THEN 'no_id'
        WHEN list_bool_or(
            [
                NOT regexp_full_match(n, '-?\d+') OR TRY_CAST(n AS BIGINT) IS NULL
                FOR n IN [id, member_id] IF n IS NOT NULL
            ] || [
                NOT regexp_full_match(n, '-?\d+') OR TRY_CAST(n AS INTEGER) IS NULL
                FOR n IN [loan_amount, total_acc, total_payment] IF n IS NOT NULL
            ] || [
                NOT regexp_full_match(n, '-?\d+(\.\d+)?')
                FOR n IN [annual_income, dti, installment, int_rate] IF n IS NOT NULL
            ]
        ) THEN 'bad_number'
        ELSE 'loaded'
    END AS verdict
FROM named
