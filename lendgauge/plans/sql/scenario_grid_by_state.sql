WITH marked AS (
    SELECT
        scenario_id, address_state, lent, paid, bad,
        loan_amount::BIGINT - total_payment AS shortfall,
        coalesce(default_shock_pct, 0) AS shock,
        coalesce(recovery_haircut_pct, 0) AS haircut,
        if(list_contains(excluded_grades, grade), 0, 1) AS kept
    FROM book, stress_scenarios
    WHERE address_state IS NOT NULL
)
SELECT
    scenario_id,
    address_state,
    sum(paid - lent)::BIGINT AS baseline_net_margin,
    sum(kept)::BIGINT AS retained_loans,
    sum(kept * lent)::BIGINT AS scenario_funded,
    floor(sum(kept * bad) * shock / 100) * coalesce(avg(shortfall) FILTER (kept * bad = 1), 0)
        + sum(kept * bad * paid) * haircut / 100 AS stress_loss,
    sum(kept * paid) - stress_loss AS scenario_received,
    scenario_received - scenario_funded AS scenario_net_margin,
    scenario_net_margin - baseline_net_margin AS margin_impact_usd,
    sum(kept * bad) * (100 + shock) / nullif(retained_loans, 0) AS scenario_default_pct
FROM marked
GROUP BY scenario_id, shock, haircut, address_state
