SELECT
    issue_period AS issue_month,
    loan_quality,
    count(*) AS applications,
    sum(lent)::BIGINT AS funded_amount,
    sum(paid)::BIGINT AS amount_received,
    100 * avg(int_rate) AS avg_interest_rate,
    100 * avg(dti) AS avg_dti
FROM book
GROUP BY issue_period, loan_quality
