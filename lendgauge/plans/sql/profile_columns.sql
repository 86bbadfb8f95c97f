WITH profiled AS (
    SELECT column_name FROM (DESCRIBE loans)
    UNION ALL
    SELECT unnest([
        'issue_year', 'issue_month', 'issue_month_name', 'issue_month_short', 'loan_quality'
    ])
)
SELECT
    column_name,
    count(row_key) - count(number) - count(text) - count(day) AS null_count,
    floor(10000e0 * null_count / greatest(count(row_key), 1) + 0.5) / 100 AS null_pct,
    count(DISTINCT number) + count(DISTINCT text) + count(DISTINCT day) AS distinct_count,
    min(number) AS min_number,
    max(number) AS max_number,
    min(day) AS min_date,
    max(day) AS max_date
FROM profiled
LEFT JOIN cells USING (column_name)
GROUP BY column_name
