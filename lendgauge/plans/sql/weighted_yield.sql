SELECT
    year(issue_date)::INTEGER AS issue_year,
    grade,
    count(*) AS loans,
    sum(lent)::BIGINT AS funded_amount,
    100 * avg(int_rate) AS avg_rate_pct,
    100 * sum(int_rate * lent) / sum(lent) FILTER (int_rate IS NOT NULL) AS weighted_rate_pct,
    100 * avg(dti) AS avg_dti_pct,
    100 * sum(dti * lent) / sum(lent) FILTER (dti IS NOT NULL) AS weighted_dti_pct
FROM book
WHERE lent > 0 AND issue_date IS NOT NULL AND grade IS NOT NULL
GROUP BY ALL
