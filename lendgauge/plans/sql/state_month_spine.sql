WITH placed AS (SELECT * FROM book WHERE address_state IS NOT NULL AND issue_date IS NOT NULL),
spine AS (
    SELECT
        address_state,
        unnest((
            SELECT generate_series(min(issue_period), max(issue_period), INTERVAL 1 MONTH) FROM placed
        ))::DATE AS issue_period
    FROM (SELECT DISTINCT address_state FROM placed)
)
SELECT
    address_state,
    issue_period AS issue_month,
    count(id) AS applications,
    coalesce(sum(lent), 0)::BIGINT AS funded_amount,
    coalesce(sum(paid), 0)::BIGINT AS amount_received,
    100 * (funded_amount / nullif(lag(funded_amount) OVER by_month, 0) - 1) AS funded_mom_pct
FROM spine
LEFT JOIN placed USING (address_state, issue_period)
GROUP BY address_state, issue_period
WINDOW by_month AS (PARTITION BY address_state ORDER BY issue_period)
