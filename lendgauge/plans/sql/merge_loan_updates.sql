SELECT
    id,
    coalesce(s.loan_status, b.loan_status) AS loan_status,
    coalesce(s.grade, b.grade) AS grade,
    coalesce(s.total_payment, b.total_payment) AS total_payment,
    CASE
        WHEN s.loan_status IS NULL THEN b.loan_quality
        WHEN s.loan_status IN ('Fully Paid', 'Current') THEN 'Good Loan'
        WHEN s.loan_status = 'Charged Off' THEN 'Bad Loan'
        ELSE 'Unclassified'
    END AS loan_quality,
    coalesce(updates, 0) AS updates_applied,
    last_effective_at
FROM book b
LEFT JOIN latest_state s ON loan_id = id
