WITH sizeable AS (SELECT *, round(avg_interest_rate, 9) AS price FROM segments WHERE loans >= 20),
points AS (
    SELECT
        dimension, price, default_rate_pct AS risk,
        rank() OVER (PARTITION BY dimension ORDER BY price)
            + count(*) OVER (PARTITION BY dimension, price) / 2 AS price_rank,
        rank() OVER (PARTITION BY dimension ORDER BY risk)
            + count(*) OVER (PARTITION BY dimension, risk) / 2 AS risk_rank
    FROM sizeable
    WHERE price IS NOT NULL
)
SELECT
    dimension,
    (SELECT count(*) FROM sizeable s WHERE s.dimension = listed.dimension) AS segments_compared,
    20 AS min_loans_per_segment,
    nullif(corr(price, risk), 'nan'::DOUBLE) AS pearson_r,
    nullif(corr(price_rank, risk_rank), 'nan'::DOUBLE) AS spearman_rho
FROM (VALUES ('sub_grade'), ('grade'), ('purpose')) listed (dimension)
LEFT JOIN points USING (dimension)
GROUP BY dimension
