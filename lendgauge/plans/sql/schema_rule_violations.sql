SELECT
    column_name,
    rule,
    count(row_key) AS violations,
    100e0 * count(row_key) / greatest((SELECT count(*) FROM loans), 1) AS violation_pct,
    count(DISTINCT offender) AS distinct_values,
    min(id) AS first_id,
    if(count(row_key) = 0, 'PASS', 'FAIL') AS status
FROM declared_rules
LEFT JOIN breaches USING (column_name, rule)
GROUP BY column_name, rule
