SELECT
    id, address_state, application_type, emp_length, emp_title, grade, home_ownership, issue_date,
    last_credit_pull_date, last_payment_date, loan_status, next_payment_date, member_id, purpose,
    sub_grade, term, verification_status, annual_income, dti, installment, int_rate, loan_amount,
    total_acc, total_payment,
    year(issue_date)::INTEGER AS issue_year,
    month(issue_date)::INTEGER AS issue_month,
    monthname(issue_date) AS issue_month_name,
    strftime(issue_date, '%b') AS issue_month_short,
    loan_quality,
    CASE
        WHEN emp_length = '< 1 year' THEN 0
        WHEN emp_length = '10+ years' THEN 10
        WHEN regexp_full_match(emp_length, '1 year|[2-9] years') THEN emp_length[1]::INTEGER
        ELSE 99
    END AS emp_length_order
FROM book
