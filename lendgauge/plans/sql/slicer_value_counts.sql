SELECT
    dimension AS column_name,
    segment AS column_value,
    count(*) AS row_count,
    bool_and(list_contains(allowed_values, segment)) AS is_allowed
FROM attributed
LEFT JOIN column_rules r ON r.column_name = dimension
WHERE dimension IN ('loan_status', 'term', 'grade', 'home_ownership', 'verification_status')
GROUP BY dimension, segment
