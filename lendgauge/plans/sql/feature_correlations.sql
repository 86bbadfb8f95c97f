WITH names AS (
    SELECT ['loan_amount', 'int_rate', 'annual_income', 'dti', 'installment', 'total_acc'] AS features
),
observations AS (
    SELECT
        bad,
        unnest((SELECT features FROM names)) AS feature,
        unnest([loan_amount, int_rate, annual_income, dti, installment, total_acc]) AS x
    FROM book
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY x)
            + count(*) OVER (PARTITION BY feature, x) / 2 AS x_rank,
        rank() OVER (PARTITION BY feature ORDER BY bad)
            + count(*) OVER (PARTITION BY feature, bad) / 2 AS bad_rank
    FROM observations
    WHERE x IS NOT NULL
),
measured AS (
    SELECT
        feature,
        count(x) AS pairs,
        nullif(corr(x, bad), 'nan'::DOUBLE) AS r,
        nullif(corr(x_rank, bad_rank), 'nan'::DOUBLE) AS rho
    FROM (SELECT unnest(features) AS feature FROM names)
    LEFT JOIN ranked USING (feature)
    GROUP BY feature
)
SELECT
    feature, pairs, round(r, 4) AS pearson_r, round(rho, 4) AS spearman_rho,
    if(r > 0, 'Positive Risk', 'Negative Risk') AS signal_direction,
    if(abs(r) > 0.1, 'Moderate', 'Weak') AS correlation_strength
FROM measured
