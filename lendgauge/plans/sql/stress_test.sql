WITH base AS (
    SELECT
        coalesce(sum(lent), 0)::DOUBLE AS funded,
        coalesce(sum(paid), 0)::DOUBLE AS received,
        100 * avg(bad) AS rate,
        count(*) FILTER (bad = 1) AS n,
        coalesce(sum(bad * paid), 0)::DOUBLE AS s,
        coalesce(avg(loan_amount::BIGINT - total_payment) FILTER (bad = 1), 0) AS l
    FROM book
),
losses (scenario_name, loss, factor, tier) AS (
    SELECT
        'default_rate_shock_25pct', floor(0.25 * n) * l, 1.25,
        if(floor(0.25 * n) * l > 5000000, 'Elevated', 'Moderate')
    FROM base
    UNION ALL
    SELECT 'recovery_haircut_30pct', 0.3 * s, 1, 'Moderate' FROM base
    UNION ALL
    SELECT 'severe_macro_crisis', floor(0.4 * n) * l + 0.25 * s, 1.4, 'Severe Capital Erosion' FROM base
),
outcomes (scenario_name, new_funded, new_received, new_rate, loss, tier) AS (
    SELECT scenario_name, funded, received - loss, rate * factor, loss, tier FROM losses, base
    UNION ALL
    SELECT
        'exclude_grades_f_g', coalesce(sum(lent), 0), coalesce(sum(paid), 0), 100 * avg(bad), NULL,
        'High Strategic Impact'
    FROM book
    WHERE grade IS NULL OR grade NOT IN ('F', 'G')
)
SELECT
    scenario_name,
    funded AS baseline_funded,
    new_funded AS scenario_funded,
    received AS baseline_received,
    round(new_received, 2) AS scenario_received,
    received - funded AS baseline_net_margin,
    round(new_received - new_funded, 2) AS scenario_net_margin,
    round(new_received - new_funded - baseline_net_margin, 2) AS margin_impact_usd,
    round(rate, 2) AS baseline_default_pct,
    round(new_rate, 2) AS scenario_default_pct,
    coalesce(round(loss, 2), abs(margin_impact_usd)) AS expected_loss_proxy_usd,
    tier AS sensitivity_tier
FROM outcomes, base
