SELECT DISTINCT * REPLACE (
    regexp_replace(loan_status, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS loan_status,
    regexp_replace(grade, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS grade
)
FROM loan_updates
