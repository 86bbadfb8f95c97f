SELECT
    loan_id, loan_status, grade, total_payment,
    CASE
        WHEN loan_status IN ('Fully Paid', 'Current') THEN 'Good Loan'
        WHEN loan_status = 'Charged Off' THEN 'Bad Loan'
        ELSE 'Unclassified'
    END AS loan_quality,
    first_effective_at, last_effective_at
FROM latest_state
