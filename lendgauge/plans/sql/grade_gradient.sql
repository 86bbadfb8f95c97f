WITH grades AS (
    SELECT
        grade,
        count(*) AS loans,
        (100 * avg(bad))::DECIMAL(28, 10)::DECIMAL(18, 2) AS default_rate_pct,
        100 * avg(int_rate) AS avg_int_rate_pct,
        (100 * sum(paid) / nullif(sum(lent), 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS recovery_pct,
        sum(paid - lent)::BIGINT AS net_cash,
        sum(lent) AS funded
    FROM book
    GROUP BY grade
)
SELECT
    * EXCLUDE (funded),
    rank() OVER (ORDER BY default_rate_pct DESC)::INTEGER AS risk_rank,
    (default_rate_pct - lag(default_rate_pct) OVER w)::DECIMAL(18, 2) AS default_rate_step,
    avg_int_rate_pct - lag(avg_int_rate_pct) OVER w AS int_rate_step,
    (100 * sum(funded) OVER w / nullif(sum(funded) OVER (), 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
        AS cumulative_pct_of_funded
FROM grades
WINDOW w AS (ORDER BY grade NULLS LAST)
