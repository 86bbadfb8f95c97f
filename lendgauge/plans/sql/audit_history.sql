-- The first run in a folder, which has no earlier one to compare with.
SELECT
    check_name, severity, status, observed,
    NULL::DOUBLE AS previous_observed,
    1::BIGINT AS runs,
    (status = 'FAIL')::BIGINT AS failing_runs,
    if(status = 'FAIL', 'NEW', 'OK') AS trend
FROM audit_checks
