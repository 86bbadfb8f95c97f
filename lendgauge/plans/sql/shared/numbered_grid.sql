SELECT
    row_number() OVER (
        ORDER BY
            issue_date, id, address_state, amount_received, annual_income, dti_pct, emp_length,
            funded_amount, grade, home_ownership, installment, interest_rate_pct, loan_status,
            purpose, sub_grade, term, verification_status
    ) AS row_no,
    *
FROM grid
