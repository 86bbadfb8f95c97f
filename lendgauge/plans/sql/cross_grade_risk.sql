SELECT
    dimension, grade, segment,
    count(*) AS loans,
    sum(bad)::BIGINT AS charged_off_loans,
    sum(lent)::BIGINT AS funded_amount,
    sum(paid)::BIGINT AS amount_received,
    sum(paid - lent)::BIGINT AS net_margin,
    100 * avg(bad) AS default_rate_pct,
    coalesce(100 * avg(bad) / nullif((SELECT all_default_pct FROM whole), 0), 1) AS risk_multiple,
    100e0 * sum(paid) / nullif(sum(lent), 0) AS recovery_rate_pct,
    100 * avg(int_rate) AS avg_interest_rate,
    100 * avg(dti) AS avg_dti
FROM attributed
WHERE dimension IN ('purpose', 'term') AND grade IS NOT NULL AND segment IS NOT NULL
GROUP BY dimension, grade, segment
HAVING count(*) >= 50
