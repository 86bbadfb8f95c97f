SELECT
    purpose,
    count(*) AS loans,
    sum(lent)::BIGINT AS funded,
    sum(paid)::BIGINT AS received,
    received - funded AS net_cash,
    (100 * avg(bad))::DECIMAL(28, 10)::DECIMAL(18, 2) AS default_rate_pct,
    (100 * received / nullif(funded, 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS recovery_pct,
    (100 * funded / nullif(sum(funded) OVER (), 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS pct_of_funded,
    dense_rank() OVER (ORDER BY received / nullif(funded, 0) NULLS FIRST)::INTEGER
        AS worst_recovery_rank,
    if(received < funded, 'LOSS-MAKING', 'profitable') AS verdict
FROM book
GROUP BY purpose
HAVING count(*) >= 50
