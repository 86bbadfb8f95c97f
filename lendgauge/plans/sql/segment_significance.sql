WITH terms AS (
    SELECT
        *,
        charged_off_loans / loans AS p,
        p + 1.96 ** 2 / (2 * loans) AS centre,
        1.96 * sqrt(p * (1 - p) / loans + 1.96 ** 2 / (4 * loans ** 2)) AS margin,
        1 + 1.96 ** 2 / loans AS scale,
        nullif(all_loans - loans, 0) AS rest,
        all_bad / all_loans AS pooled
    FROM whole, (SELECT * FROM risk_segments)
)
SELECT
    dimension, segment, loans, charged_off_loans AS charged_off, default_rate_pct,
    if(p = 0, 0, 100 * (centre - margin) / scale) AS low_pct,
    100 * (centre + margin) / scale AS high_pct,
    (p - (all_bad - charged_off_loans) / rest)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / loans + 1 / rest)), 0) AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS is_significant
FROM terms
