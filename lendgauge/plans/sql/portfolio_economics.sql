WITH lines AS (
    SELECT
        if(grouping(loan_status) = 1, 'Total portfolio', loan_status) AS segment,
        grouping(loan_status) = 1 AS is_total,
        count(*) AS loans,
        coalesce(sum(lent), 0)::BIGINT AS funded_amount,
        coalesce(sum(paid), 0)::BIGINT AS amount_received
    FROM book
    GROUP BY ROLLUP (loan_status)
)
SELECT
    lines.*,
    amount_received - funded_amount AS net_margin,
    coalesce(100e0 * amount_received / nullif(funded_amount, 0), 0) AS recovery_rate_pct,
    coalesce(100e0 * loans / nullif(all_loans, 0), 0) AS share_of_loans_pct,
    coalesce(100e0 * funded_amount / nullif(all_lent, 0), 0) AS share_of_funded_pct,
    coalesce(100e0 * net_margin / nullif(all_lent, 0), 0) AS net_pct_of_funded
FROM whole, lines
WHERE segment IS NOT NULL
