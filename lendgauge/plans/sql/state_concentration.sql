WITH states AS (
    SELECT
        row_number() OVER (ORDER BY sum(lent) DESC, address_state)::INTEGER AS funding_rank,
        address_state,
        count(*) AS loans,
        sum(lent)::BIGINT AS funded,
        (100 * avg(bad))::DECIMAL(28, 10)::DECIMAL(18, 2) AS default_rate_pct
    FROM book
    GROUP BY address_state
)
SELECT
    states.*,
    (100 * funded / nullif(all_lent, 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS pct_of_funded,
    (100 * sum(funded) OVER (ORDER BY funding_rank) / nullif(all_lent, 0))
        ::DECIMAL(28, 10)::DECIMAL(18, 2) AS cumulative_pct_of_funded
FROM whole, states
