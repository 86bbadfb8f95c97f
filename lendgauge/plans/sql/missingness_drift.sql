WITH halves AS (
    SELECT
        column_name,
        number IS NULL AND text IS NULL AND day IS NULL AS is_missing,
        max(number) FILTER (column_name = 'issue_month') OVER (PARTITION BY row_key) >= 7 AS late
    FROM cells
)
SELECT
    column_name,
    count(*) FILTER (is_missing AND NOT late) AS baseline_missing,
    count(*) FILTER (is_missing AND late) AS current_missing,
    100e0 * baseline_missing / count(*) FILTER (NOT late) AS baseline_pct,
    100e0 * current_missing / count(*) FILTER (late) AS current_pct,
    current_pct - baseline_pct AS change_pp
FROM halves
WHERE NOT regexp_matches(column_name, 'issue_year|issue_month|loan_quality')
GROUP BY column_name
HAVING count(DISTINCT late) = 2
