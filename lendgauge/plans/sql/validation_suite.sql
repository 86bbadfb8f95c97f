WITH outcomes (check_name, severity, passes, observed) AS (
    SELECT
        check_name,
        CASE severity WHEN 'WARNING' THEN 'WARN' WHEN 'INFO' THEN 'INFO' ELSE 'FAIL' END,
        status = 'PASS',
        observed
    FROM audit_checks
    WHERE check_name NOT IN ('categorical_domains', 'issue_date_freshness')
    UNION ALL
    SELECT
        'single_issue_year', 'FAIL', count(DISTINCT year(issue_date)) = 1,
        date_diff('year', min(issue_date), max(issue_date)) + 1
    FROM book
    UNION ALL
    SELECT 'term_trimmed', 'FAIL', count(*) = 0, count(*)
    FROM loans
    WHERE regexp_matches(term, '^[\s\pZ\x0B\x85]|[\s\pZ\x0B\x85]$')
)
SELECT check_name, severity, if(passes, 'PASS', severity) AS status, observed FROM outcomes
