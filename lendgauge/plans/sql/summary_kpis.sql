WITH periods (period_name, starting) AS (
    SELECT unnest(['total', 'mtd', 'pmtd']),
        unnest([NULL, max(issue_period), max(issue_period) - INTERVAL 1 MONTH])
    FROM book
),
figures AS (
    SELECT
        period_name,
        unnest([
            'Total Loan Applications', 'Total Funded Amount', 'Total Amount Received',
            'Average Interest Rate', 'Average DTI'
        ]) AS kpi,
        unnest([count(id), sum(lent), sum(paid), 100 * avg(int_rate), 100 * avg(dti)]) AS amount
    FROM periods
    LEFT JOIN book ON period_name = 'total' OR issue_period = starting
    GROUP BY period_name
)
SELECT
    kpi,
    coalesce(max(amount) FILTER (period_name = 'total'), 0) AS total,
    coalesce(max(amount) FILTER (period_name = 'mtd'), 0) AS mtd,
    coalesce(max(amount) FILTER (period_name = 'pmtd'), 0) AS pmtd,
    100 * (mtd - pmtd) / nullif(pmtd, 0) AS mom_pct,
    CASE WHEN mom_pct >= 0 THEN '▲' WHEN mom_pct < 0 THEN '▼' END AS arrow
FROM figures
GROUP BY kpi
