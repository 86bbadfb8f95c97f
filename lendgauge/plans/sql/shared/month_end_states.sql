WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(effective_at)), max(effective_at), INTERVAL 1 MONTH
    ))) AS month_end
    FROM feed
)
SELECT
    month_end,
    loan_id,
    arg_max(loan_status, (effective_at, update_id)) FILTER (loan_status IS NOT NULL) AS status,
    arg_max(total_payment, (effective_at, update_id)) FILTER (total_payment IS NOT NULL) AS cash
FROM month_ends
JOIN feed ON effective_at::DATE <= month_end
GROUP BY month_end, loan_id
HAVING status IS NOT NULL
