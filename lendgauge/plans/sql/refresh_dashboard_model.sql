WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(issue_date)), 1, 1), make_date(year(max(issue_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM book
)
SELECT
    d AS calendar_date,
    year(d)::INTEGER AS calendar_year,
    'Q' || quarter(d) AS quarter_name,
    month(d)::INTEGER AS month_number,
    monthname(d) AS month_name,
    strftime(d, '%b') AS month_short,
    strftime(d, '%Y-%m') AS year_month,
    day(d)::INTEGER AS day_of_month,
    isodow(d)::INTEGER AS weekday_number,
    dayname(d) AS weekday_name,
    isodow(d) > 5 AS is_weekend,
    date_trunc('month', d)::DATE AS start_of_month,
    last_day(d) AS end_of_month,
    count(id) AS applications,
    coalesce(sum(lent), 0)::BIGINT AS funded_amount,
    coalesce(sum(paid), 0)::BIGINT AS amount_received
FROM days
LEFT JOIN book ON issue_date = d
GROUP BY d
