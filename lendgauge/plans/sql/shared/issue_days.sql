WITH span AS (
    SELECT unnest(generate_series(min(issue_date), max(issue_date), INTERVAL 1 DAY))::DATE AS d FROM book
)
SELECT
    d, count(id) AS n, sum(lent) AS lent, sum(paid) AS paid,
    sum(int_rate) AS rates, count(int_rate) AS rated
FROM span
LEFT JOIN book ON issue_date = d
GROUP BY d
