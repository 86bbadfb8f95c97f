WITH keyed AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS row_key,
        year(issue_date) AS issue_year,
        month(issue_date) AS issue_month,
        monthname(issue_date) AS issue_month_name,
        strftime(issue_date, '%b') AS issue_month_short
    FROM book
)
SELECT
    row_key, id, 'number' AS kind,
    unnest([
        'id', 'member_id', 'annual_income', 'dti', 'installment', 'int_rate', 'loan_amount',
        'total_acc', 'total_payment', 'issue_year', 'issue_month'
    ]) AS column_name,
    unnest([
        id, member_id, annual_income, dti, installment, int_rate, loan_amount, total_acc,
        total_payment, issue_year, issue_month
    ]) AS number
FROM keyed
UNION ALL BY NAME
SELECT
    row_key, id, 'text' AS kind,
    unnest([
        'address_state', 'application_type', 'emp_length', 'emp_title', 'grade', 'home_ownership',
        'loan_status', 'purpose', 'sub_grade', 'term', 'verification_status', 'issue_month_name',
        'issue_month_short', 'loan_quality'
    ]) AS column_name,
    unnest([
        address_state, application_type, emp_length, emp_title, grade, home_ownership,
        loan_status, purpose, sub_grade, term, verification_status, issue_month_name,
        issue_month_short, loan_quality
    ]) AS text
FROM keyed
UNION ALL BY NAME
SELECT
    row_key, id, 'date' AS kind,
    unnest([
        'issue_date', 'last_credit_pull_date', 'last_payment_date', 'next_payment_date'
    ]) AS column_name,
    unnest([
        issue_date, last_credit_pull_date, last_payment_date, next_payment_date
    ]) AS day
FROM keyed
