WITH assertions (check_name, observed, passes, otherwise) AS (
    SELECT 'id_is_unique', count(DISTINCT id)::DOUBLE, count(DISTINCT id) = count(*), 'FAIL' FROM book
    UNION ALL
    SELECT 'three_statuses', count(DISTINCT loan_status) AS n, n = 3, 'FAIL' FROM book
    UNION ALL
    SELECT 'int_rate_is_fraction', max(int_rate) AS n, n < 1, 'FAIL' FROM book
    UNION ALL
    SELECT 'dti_is_fraction', max(dti) AS n, n < 1, 'FAIL' FROM book
    UNION ALL
    SELECT 'no_negative_amounts', least(min(loan_amount), min(total_payment)) AS n, n >= 0, 'FAIL'
    FROM book
    UNION ALL
    SELECT 'single_issue_year', count(DISTINCT year(issue_date)) AS n, n = 1, 'FAIL' FROM book
    UNION ALL
    SELECT 'term_trimmed', count(DISTINCT term) AS n, n = 0, 'FAIL'
    FROM loans WHERE regexp_matches(term, '^[\s\pZ\x0B\x85]|[\s\pZ\x0B\x85]$')
    UNION ALL
    SELECT 'payment_after_issue', count(*) AS n, n = 0, 'WARN' FROM book WHERE gap < 0
    UNION ALL
    SELECT 'short_term_lasts_a_year', count(*) AS n, n = 0, 'WARN'
    FROM book WHERE loan_status = 'Fully Paid' AND term = '36 months' AND gap < 365
)
SELECT check_name, if(passes, 'PASS', otherwise) AS status, observed FROM assertions
