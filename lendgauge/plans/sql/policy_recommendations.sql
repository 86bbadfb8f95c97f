WITH rated AS (SELECT * FROM segments WHERE loans >= 100),
largest_state AS (
    SELECT segment, 100e0 * funded_amount / nullif((SELECT all_lent FROM whole), 0) AS portion
    FROM segments
    WHERE dimension = 'address_state'
    ORDER BY funded_amount DESC, segment
    LIMIT 1
),
triggered (action, affected_segment, metric, observed_value, confidence) AS (
    SELECT 'REPRICE', 'Purpose: ' || segment, 'net_margin_usd', net_margin::DOUBLE, 'HIGH'
    FROM segments WHERE dimension = 'purpose' AND loans >= 50 AND net_margin < 0
    UNION ALL
    SELECT 'TIGHTEN', 'Credit Grade: ' || segment, 'default_rate_pct', default_rate_pct, 'HIGH'
    FROM rated WHERE dimension = 'grade' AND default_rate_pct >= 25
    UNION ALL
    SELECT 'REVIEW', 'Loan Term: 60 months', 'default_rate_pct', default_rate_pct, 'HIGH'
    FROM rated WHERE dimension = 'term' AND segment = '60 months' AND default_rate_pct >= 20
    UNION ALL
    SELECT 'MAINTAIN', 'Credit Grade: A', 'default_rate_pct', default_rate_pct, 'HIGH'
    FROM rated WHERE dimension = 'grade' AND segment = 'A' AND default_rate_pct <= 7
    UNION ALL
    SELECT 'INVESTIGATE', 'DTI Band: 25%+', 'default_rate_pct', default_rate_pct, 'MEDIUM'
    FROM rated
    WHERE dimension = 'dti_band' AND segment = '25%+'
        AND default_rate_pct > 1.15 * (SELECT all_default_pct FROM whole)
    UNION ALL
    SELECT 'MONITOR', 'Geographic State: ' || segment, 'state_funded_share_pct', portion, 'MEDIUM'
    FROM largest_state WHERE portion >= 15
)
SELECT * FROM triggered
