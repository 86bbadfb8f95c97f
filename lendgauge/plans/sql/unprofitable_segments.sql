SELECT
    dimension,
    segment,
    row_number() OVER (PARTITION BY dimension ORDER BY net_margin, segment)::INTEGER AS loss_rank,
    loans, funded_amount, amount_received, net_margin, default_rate_pct, recovery_rate_pct
FROM risk_segments
WHERE loans >= 50 AND net_margin < 0
