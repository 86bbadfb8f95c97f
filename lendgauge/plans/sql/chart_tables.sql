SELECT
    dimension, segment, loans,
    greatest(5, round_even(all_loans * 65 / 10000, 0))::BIGINT AS min_loans,
    default_rate_pct,
    all_default_pct AS portfolio_default_pct
FROM whole, (SELECT * FROM segments)
WHERE loans >= min_loans AND dimension IN (
    'term', 'home_ownership', 'emp_length', 'dti_band', 'loan_size_band', 'income_quintile'
)
