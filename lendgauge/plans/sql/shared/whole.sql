SELECT
    count(*) AS all_loans,
    sum(bad)::BIGINT AS all_bad,
    sum(lent)::BIGINT AS all_lent,
    100e0 * sum(bad) / count(*) AS all_default_pct
FROM book
