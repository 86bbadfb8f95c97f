WITH months AS (
    SELECT
        issue_period AS issue_month,
        count(*) AS applications,
        sum(lent)::BIGINT AS funded,
        sum(paid)::BIGINT AS received,
        (100 * avg(bad))::DECIMAL(28, 10)::DECIMAL(18, 2) AS cohort_default_rate_pct,
        100 * avg(int_rate) AS avg_int_rate_pct
    FROM book
    WHERE issue_date IS NOT NULL
    GROUP BY issue_period
)
SELECT
    *,
    (sum(applications) OVER w)::BIGINT AS running_applications,
    (sum(funded) OVER w)::BIGINT AS running_funded,
    (100 * applications / lag(applications) OVER w - 100)::DECIMAL(28, 10)::DECIMAL(18, 2)
        AS applications_mom_pct,
    (100 * funded / nullif(lag(funded) OVER w, 0) - 100)::DECIMAL(28, 10)::DECIMAL(18, 2)
        AS funded_mom_pct,
    (avg(applications) OVER (w ROWS 2 PRECEDING))::DECIMAL(18, 1) AS applications_3mo_avg
FROM months
WINDOW w AS (ORDER BY issue_month)
