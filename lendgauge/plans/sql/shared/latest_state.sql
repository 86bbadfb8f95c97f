SELECT
    loan_id,
    arg_max(loan_status, (effective_at, update_id)) FILTER (loan_status IS NOT NULL) AS loan_status,
    arg_max(grade, (effective_at, update_id)) FILTER (grade IS NOT NULL) AS grade,
    arg_max(total_payment, (effective_at, update_id))
        FILTER (total_payment IS NOT NULL) AS total_payment,
    count(*) AS updates,
    min(effective_at) AS first_effective_at,
    max(effective_at) AS last_effective_at
FROM feed
GROUP BY loan_id
