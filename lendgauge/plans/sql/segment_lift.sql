SELECT
    dimension, segment, loans, charged_off_loans AS charged_off, funded_amount,
    avg_interest_rate AS avg_int_rate, default_rate_pct, portfolio_default_pct, lift_ratio,
    CASE
        WHEN loans >= 300 THEN 'ROBUST SAMPLE'
        WHEN loans >= 100 THEN 'MODERATE SAMPLE'
        ELSE 'LOW SAMPLE (Directional only)'
    END AS confidence
FROM lifts
WHERE dimension IN ('term', 'grade', 'purpose', 'address_state') AND loans >= 50
