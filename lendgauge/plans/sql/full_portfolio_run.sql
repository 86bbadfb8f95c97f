WITH top_states AS (
    SELECT sum(lent) AS funded
    FROM book
    WHERE address_state IS NOT NULL
    GROUP BY address_state
    ORDER BY funded DESC
    LIMIT 5
)
SELECT
    count(*) AS total_loans,
    count(*) FILTER (bad = 1) AS charged_off_loans,
    100 * avg(bad) AS default_rate_pct,
    coalesce(sum(lent), 0)::BIGINT AS funded_amount,
    coalesce(sum(paid), 0)::BIGINT AS amount_received,
    amount_received - funded_amount AS net_margin,
    100e0 * net_margin / nullif(funded_amount, 0) AS return_pct,
    coalesce(sum(loan_amount::BIGINT - total_payment) FILTER (bad = 1), 0)::BIGINT AS charge_off_loss,
    100 * avg(bad) FILTER (grade = 'A') AS grade_a_default_pct,
    100 * avg(bad) FILTER (grade = 'G') AS grade_g_default_pct,
    avg(bad) FILTER (term = '60 months')
        / nullif(avg(bad) FILTER (term = '36 months'), 0) AS term_risk_multiple,
    coalesce(sum(paid - lent) FILTER (purpose = 'small business'), 0)::BIGINT AS small_business_margin,
    100e0 * (SELECT coalesce(sum(funded), 0) FROM top_states)
        / nullif(sum(lent), 0) AS top5_state_share_pct,
    (
        SELECT if(count(*) = 0, 'PASSED', 'FAILED')
        FROM audit_checks
        WHERE status = 'FAIL' AND severity IN ('BLOCKER', 'ERROR')
    ) AS gate_status
FROM book
