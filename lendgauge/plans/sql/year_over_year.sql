WITH monthly AS (
    SELECT
        date_trunc('month', d)::DATE AS issue_month,
        sum(n)::BIGINT AS applications,
        coalesce(sum(lent), 0)::BIGINT AS funded_amount
    FROM issue_days
    GROUP BY issue_month
),
to_date AS (
    SELECT
        *,
        (sum(applications) OVER so_far)::BIGINT AS ytd_applications,
        (sum(funded_amount) OVER so_far)::BIGINT AS ytd_funded_amount
    FROM monthly
    WINDOW so_far AS (PARTITION BY year(issue_month) ORDER BY issue_month)
)
SELECT
    now.*,
    100 * (now.applications / nullif(was.applications, 0) - 1) AS applications_yoy_pct,
    100 * (now.funded_amount / nullif(was.funded_amount, 0) - 1) AS funded_amount_yoy_pct,
    100 * (now.ytd_applications / nullif(was.ytd_applications, 0) - 1) AS ytd_applications_yoy_pct,
    100 * (now.ytd_funded_amount / nullif(was.ytd_funded_amount, 0) - 1)
        AS ytd_funded_amount_yoy_pct
FROM to_date now
LEFT JOIN to_date was ON was.issue_month + INTERVAL 1 YEAR = now.issue_month
