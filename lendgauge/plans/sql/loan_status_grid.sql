SELECT
    loan_status,
    count(*) AS total_loan_applications,
    sum(lent)::BIGINT AS total_funded_amount,
    sum(paid)::BIGINT AS total_amount_received,
    100 * avg(int_rate) AS avg_interest_rate,
    100 * avg(dti) AS avg_dti,
    sum(if(is_latest, lent, 0))::BIGINT AS mtd_funded_amount,
    sum(if(is_latest, paid, 0))::BIGINT AS mtd_amount_received
FROM (SELECT *, issue_period = max(issue_period) OVER () AS is_latest FROM book)
WHERE loan_status IS NOT NULL
GROUP BY loan_status
