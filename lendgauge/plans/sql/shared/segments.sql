SELECT
    dimension,
    segment,
    count(*) AS loans,
    sum(bad)::BIGINT AS charged_off_loans,
    sum(lent)::BIGINT AS funded_amount,
    sum(paid)::BIGINT AS amount_received,
    sum(paid - lent)::BIGINT AS net_margin,
    100e0 * sum(bad) / count(*) AS default_rate_pct,
    100e0 * sum(paid) / nullif(sum(lent), 0) AS recovery_rate_pct,
    100e0 * count(*) / (SELECT all_loans FROM whole) AS share_of_loans_pct,
    100 * avg(int_rate) AS avg_interest_rate,
    100 * avg(dti) AS avg_dti,
    avg(loan_amount) AS avg_loan_amount,
    median(annual_income) AS median_annual_income
FROM attributed
WHERE segment IS NOT NULL
GROUP BY dimension, segment
