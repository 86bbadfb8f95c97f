SELECT
    dimension,
    segment AS segment_value,
    row_number() OVER (ORDER BY default_rate_pct DESC, dimension, segment)::INTEGER AS risk_rank,
    loans, default_rate_pct, avg_interest_rate, recovery_rate_pct, net_margin
FROM risk_segments
WHERE loans >= 300
