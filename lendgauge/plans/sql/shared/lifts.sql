SELECT
    s.*,
    all_default_pct::DECIMAL(28, 10)::DECIMAL(18, 2)::DOUBLE AS portfolio_default_pct,
    (default_rate_pct / nullif(all_default_pct, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)::DOUBLE
        AS lift_ratio
FROM whole, (SELECT * FROM segments) s
