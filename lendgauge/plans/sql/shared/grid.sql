SELECT
    id, purpose, home_ownership, grade, sub_grade, issue_date, loan_status, term, emp_length,
    address_state, verification_status, annual_income,
    100 * dti AS dti_pct,
    100 * int_rate AS interest_rate_pct,
    installment,
    loan_amount AS funded_amount,
    total_payment AS amount_received
FROM book
