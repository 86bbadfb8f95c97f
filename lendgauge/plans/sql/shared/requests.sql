SELECT DISTINCT * REPLACE (
    regexp_replace(grade, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS grade,
    nullif(int_rate, 'nan'::DOUBLE) AS int_rate,
    nullif(dti, 'nan'::DOUBLE) AS dti
)
FROM loan_applications
