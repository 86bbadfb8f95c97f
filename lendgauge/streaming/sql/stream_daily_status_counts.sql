SELECT
    effective_at::DATE AS effective_date,
    loan_status,
    count(*) AS updates,
    count(*) FILTER (received_at > effective_at + INTERVAL 24 HOUR) AS late_updates,
    floor(max(epoch_us(received_at) - epoch_us(effective_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM feed
WHERE loan_status IS NOT NULL
GROUP BY ALL
