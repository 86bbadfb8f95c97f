SELECT
    dimension,
    if(dimension = 'grade', 'Grade G', segment) AS segment,
    'default_rate_pct' AS metric,
    loans AS sample_size,
    portfolio_default_pct AS baseline_value,
    default_rate_pct::DECIMAL(28, 10)::DECIMAL(18, 2)::DOUBLE AS observed_value,
    lift_ratio AS effect_size
FROM lifts
WHERE dimension = 'term' AND lifts.segment = '60 months' AND loans >= 100
    OR dimension = 'grade' AND lifts.segment = 'G' AND loans >= 50
    OR dimension = 'purpose' AND lifts.segment = 'small business' AND loans >= 100
