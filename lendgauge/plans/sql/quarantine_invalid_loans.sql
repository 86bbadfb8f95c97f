SELECT id, count(*)::INTEGER AS rule_count, string_agg(reason, ',' ORDER BY reason) AS reasons
FROM (
    SELECT row_key, id, column_name || ':' || rule AS reason FROM breaches
    UNION ALL
    SELECT row_key, id, 'id:duplicate'
    FROM cells
    WHERE column_name = 'id'
    QUALIFY count(*) OVER (PARTITION BY id) > 1
)
GROUP BY row_key, id
