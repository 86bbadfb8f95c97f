WITH transitions AS (
    SELECT lag(status) OVER (PARTITION BY loan_id ORDER BY month_end) AS from_status, status AS to_status
    FROM month_end_states
)
SELECT
    from_status,
    to_status,
    count(*) AS loan_months,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate_pct
FROM transitions
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
