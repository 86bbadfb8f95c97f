WITH margins AS (
    SELECT
        dimension, loans,
        charged_off_loans AS b,
        loans - charged_off_loans AS g,
        nullif(sum(b) OVER (PARTITION BY dimension), 0) AS all_b,
        nullif(sum(g) OVER (PARTITION BY dimension), 0) AS all_g
    FROM segments
    WHERE dimension NOT IN ('income_quintile', 'loan_status', 'issue_month')
),
expectations AS (
    SELECT
        *,
        loans * all_b / (all_b + all_g) AS expected_b,
        loans * all_g / (all_b + all_g) AS expected_g,
        (b + 0.5e0) / all_b AS share_b,
        (g + 0.5e0) / all_g AS share_g
    FROM margins
),
tested AS (
    SELECT
        dimension,
        sum(b + g)::BIGINT AS loans,
        count(*) - 1 AS degrees_of_freedom,
        sum((b - expected_b) ** 2 / expected_b + (g - expected_g) ** 2 / expected_g) AS chi_square,
        sqrt(chi_square / sum(b + g)) AS cramers_v,
        sum((share_b - share_g) * ln(share_b / share_g)) AS information_value,
        2 / (9 * nullif(degrees_of_freedom, 0)) AS spread
    FROM expectations
    GROUP BY dimension
)
SELECT
    * EXCLUDE (spread),
    coalesce((cbrt(chi_square / degrees_of_freedom) - 1 + spread) / sqrt(spread) > 1.645, false)
        AS is_significant,
    CASE
        WHEN information_value >= 0.3 THEN 'Strong'
        WHEN information_value >= 0.1 THEN 'Medium'
        WHEN information_value >= 0.02 THEN 'Weak'
        WHEN information_value >= 0 THEN 'None'
    END AS predictive_power
FROM tested
