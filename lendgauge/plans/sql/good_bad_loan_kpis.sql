SELECT
    category,
    loan_status_included,
    100e0 * count(id) / greatest((SELECT count(*) FROM loans), 1) AS application_pct,
    count(id) AS applications,
    coalesce(sum(lent), 0)::BIGINT AS funded_amount,
    coalesce(sum(paid), 0)::BIGINT AS amount_received
FROM (
    VALUES ('Good Loan', 'Fully Paid, Current'), ('Bad Loan', 'Charged Off')
) categories (category, loan_status_included)
LEFT JOIN book ON loan_quality = category
GROUP BY category, loan_status_included
