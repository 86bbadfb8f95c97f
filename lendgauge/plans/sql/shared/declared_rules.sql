SELECT *, 'required' AS rule FROM column_rules WHERE is_required
UNION ALL
SELECT *, 'range' FROM column_rules WHERE coalesce(min_value, max_value) IS NOT NULL
UNION ALL
SELECT *, 'domain' FROM column_rules WHERE allowed_values IS NOT NULL
