WITH weeks AS (
    SELECT
        date_trunc('week', d)::DATE AS week_start,
        unnest(['loans_per_day', 'funded_per_day', 'default_rate_pct', 'avg_interest_rate'])
            AS metric,
        unnest([
            count(id) / count(DISTINCT d),
            coalesce(sum(loan_amount), 0) / count(DISTINCT d),
            100 * avg(bad),
            100 * avg(int_rate)
        ]) AS observed
    FROM issue_days
    LEFT JOIN book ON issue_date = d
    GROUP BY week_start
),
limits AS (
    SELECT
        now.*,
        if(count(was.week_start) = 12, avg(was.observed), NULL) AS centre,
        centre - 3 * stddev_samp(was.observed) AS lower_limit,
        centre + 3 * stddev_samp(was.observed) AS upper_limit
    FROM weeks now
    LEFT JOIN weeks was
        ON was.metric = now.metric AND now.week_start - was.week_start BETWEEN 7 AND 84
    GROUP BY now.week_start, now.metric, now.observed
)
SELECT
    *,
    CASE
        WHEN observed > upper_limit + 1e-9 * abs(centre) THEN 'HIGH'
        WHEN observed < lower_limit - 1e-9 * abs(centre) THEN 'LOW'
        WHEN observed + upper_limit IS NULL THEN 'NOT JUDGED'
        ELSE 'IN CONTROL'
    END AS signal
FROM limits
