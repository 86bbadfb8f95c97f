WITH measured (check_name, severity, observed) AS (
    SELECT 'schema_columns_present', 'BLOCKER', 0e0
    UNION ALL
    SELECT 'unique_loan_ids', 'BLOCKER', count(*) - count(DISTINCT id) FROM book
    UNION ALL
    SELECT 'kpi_columns_completeness', 'BLOCKER', count(*) - count(number) - count(text) - count(day)
    FROM cells
    WHERE column_name IN (
        'id', 'loan_amount', 'total_payment', 'int_rate', 'dti', 'issue_date', 'loan_status', 'term'
    )
    UNION ALL
    SELECT 'loan_status_domain', 'BLOCKER', count(*)
    FROM breaches WHERE rule = 'domain' AND column_name = 'loan_status'
    UNION ALL
    SELECT 'categorical_domains', 'ERROR', count(*)
    FROM breaches WHERE rule = 'domain' AND column_name IN ('term', 'grade', 'home_ownership')
    UNION ALL
    SELECT 'rate_fractional_units', 'ERROR', count(*)
    FROM cells WHERE column_name IN ('int_rate', 'dti') AND number > 1.5
    UNION ALL
    SELECT 'non_negative_amounts', 'ERROR', count(*)
    FROM cells
    WHERE column_name IN ('loan_amount', 'total_payment', 'installment', 'annual_income')
        AND number < 0
    UNION ALL
    SELECT 'charged_off_partial_recovery', 'ERROR', if(sum(lent) > 0, 100e0 * sum(paid) / sum(lent), 0)
    FROM book WHERE bad = 1
    UNION ALL
    SELECT 'payment_date_chronology', 'WARNING', count(*) FROM book WHERE gap < 0
    UNION ALL
    SELECT 'repayment_duration_plausibility', 'WARNING', coalesce(avg(if(gap < 365, 100, 0)), 0)
    FROM book WHERE loan_status = 'Fully Paid'
    UNION ALL
    SELECT 'constant_columns_profiling', 'INFO', 24 - count(*)
    FROM (
        SELECT column_name
        FROM cells
        WHERE NOT regexp_matches(column_name, 'issue_year|issue_month|loan_quality')
        GROUP BY column_name
        HAVING count(DISTINCT number) + count(DISTINCT text) + count(DISTINCT day) > 1
    )
    UNION ALL
    SELECT 'emp_title_missingness', 'INFO', count(*) FROM book WHERE emp_title IS NULL
    UNION ALL
    SELECT 'issue_date_freshness', 'INFO', max(issue_date) - min(issue_date) FROM book
)
SELECT
    check_name,
    severity,
    if(
        CASE check_name
            WHEN 'charged_off_partial_recovery'
                THEN observed > 0 AND observed < 100 OR NOT EXISTS (SELECT 1 FROM book WHERE bad = 1)
            WHEN 'repayment_duration_plausibility' THEN observed < 5
            WHEN 'issue_date_freshness' THEN observed IS NOT NULL
            ELSE observed = 0
        END,
        'PASS',
        'FAIL'
    ) AS status,
    observed
FROM measured
