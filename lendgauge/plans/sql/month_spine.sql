SELECT
    date_trunc('month', d)::DATE AS issue_month,
    sum(n)::BIGINT AS applications,
    coalesce(sum(lent), 0)::BIGINT AS funded_amount,
    coalesce(sum(paid), 0)::BIGINT AS amount_received,
    100 * (funded_amount / nullif(lag(funded_amount) OVER (ORDER BY issue_month), 0) - 1)
        AS funded_mom_pct
FROM issue_days
GROUP BY issue_month
