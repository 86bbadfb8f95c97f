WITH ladders (dimension, tiers) AS (
    VALUES
        ('grade', ['A', 'B', 'C', 'D', 'E', 'F', 'G']),
        ('term', ['36 months', '60 months']),
        ('dti_band', ['0-10%', '10-15%', '15-20%', '20-25%', '25%+']),
        ('income_quintile', ['Q1 (lowest)', 'Q2', 'Q3', 'Q4', 'Q5 (highest)'])
),
rates AS (
    SELECT dimension, segment, tier_no, coalesce(loans, 0) AS n, coalesce(default_rate_pct, 0) AS rate
    FROM (
        SELECT dimension, unnest(tiers) AS segment, generate_subscripts(tiers, 1) AS tier_no FROM ladders
    )
    LEFT JOIN segments USING (dimension, segment)
),
steps AS (
    SELECT
        *,
        rate > lead(rate, 1, 100) OVER (PARTITION BY dimension ORDER BY tier_no) AS is_violation,
        rank() OVER (PARTITION BY dimension ORDER BY rate)
            + count(*) OVER (PARTITION BY dimension, rate) / 2 AS rate_rank
    FROM rates
)
SELECT
    dimension, segment AS tier, tier_no::INTEGER AS tier_no, n AS loans, rate AS default_rate_pct,
    is_violation,
    NOT bool_or(is_violation) OVER w AS is_monotonic,
    if(
        dimension = 'term',
        if(is_monotonic, 1, -1),
        round(nullif(corr(tier_no, rate_rank) OVER w, 'nan'::DOUBLE), 4)
    ) AS spearman_rho
FROM steps
WINDOW w AS (PARTITION BY dimension)
