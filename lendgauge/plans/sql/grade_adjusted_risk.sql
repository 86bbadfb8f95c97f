WITH graded AS (
    SELECT
        dimension, segment, grade, bad,
        avg(bad) OVER (PARTITION BY dimension, grade) AS p,
        count(*) OVER (PARTITION BY dimension, grade) AS peers,
        count(*) OVER (PARTITION BY dimension, grade, segment) AS alike
    FROM attributed
    WHERE
        segment IS NOT NULL AND grade IS NOT NULL
        AND dimension IN (
            'term', 'purpose', 'home_ownership', 'verification_status', 'dti_band', 'loan_size_band'
        )
)
SELECT
    dimension, segment,
    count(*) AS loans,
    sum(bad)::BIGINT AS charged_off_loans,
    fsum(p) AS expected_charged_off,
    100 * avg(bad) / (SELECT nullif(all_default_pct, 0) FROM whole) AS crude_multiple,
    sum(bad) / nullif(fsum(p), 0) AS adjusted_multiple,
    fsum(bad - p) / nullif(sqrt(sum(p * (1 - p) * (peers - alike) / nullif(peers - 1, 0))), 0)
        AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS is_significant
FROM graded
GROUP BY dimension, segment
