SELECT
    month_end,
    status AS loan_status,
    count(*) AS loans,
    coalesce(sum(cash), 0)::BIGINT AS amount_received
FROM month_end_states
GROUP BY month_end, status
