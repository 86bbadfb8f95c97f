SELECT
    count(*) AS total_checks,
    count(*) FILTER (status = 'PASS') AS passed,
    total_checks - passed AS failed,
    count(*) FILTER (status = 'FAIL' AND severity = 'BLOCKER') AS blockers,
    count(*) FILTER (status = 'FAIL' AND severity = 'ERROR') AS errors,
    count(*) FILTER (status = 'FAIL' AND severity = 'WARNING') AS warnings,
    count(*) FILTER (status = 'FAIL' AND severity = 'INFO') AS infos,
    if(blockers = 0 AND errors = 0, 'PASSED', 'FAILED') AS gate_status
FROM audit_checks
