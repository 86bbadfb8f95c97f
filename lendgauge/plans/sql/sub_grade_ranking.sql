SELECT
    (row_number() OVER w)::INTEGER AS overall_risk_rank,
    grade,
    sub_grade,
    count(*) AS loans,
    (100 * avg(bad))::DECIMAL(28, 10)::DECIMAL(18, 2) AS default_rate_pct,
    100 * avg(int_rate) AS avg_int_rate_pct,
    sum(paid - lent)::BIGINT AS net_cash,
    row_number() OVER (PARTITION BY grade ORDER BY sum(bad) / count(*) DESC, sub_grade)::INTEGER
        AS risk_rank_in_grade,
    (ntile(4) OVER w)::INTEGER AS risk_quartile
FROM book
GROUP BY grade, sub_grade
HAVING count(*) >= 20
WINDOW w AS (ORDER BY sum(bad) / count(*) DESC, sub_grade, grade)
QUALIFY overall_risk_rank <= 10
