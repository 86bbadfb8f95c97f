SELECT row_key, id, column_name, rule, coalesce(text, number::VARCHAR) AS offender
FROM cells
JOIN declared_rules USING (column_name)
WHERE CASE rule
    WHEN 'required' THEN number IS NULL AND text IS NULL AND day IS NULL
    WHEN 'range' THEN number < min_value OR number > max_value
    WHEN 'domain' THEN NOT list_contains(allowed_values, text)
END
