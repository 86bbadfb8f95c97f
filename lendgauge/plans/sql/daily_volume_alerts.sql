WITH compared AS (
    SELECT
        d AS calendar_date,
        n AS loans,
        (d - (SELECT max(p.d) FROM issue_days p WHERE p.d <= t.d AND p.n > 0))::INTEGER
            AS days_since_last_loan,
        (
            SELECT if(count(*) = 4, avg(p.n), NULL) FROM issue_days p WHERE t.d - p.d IN (7, 14, 21, 28)
        ) AS expected_loans
    FROM issue_days t
)
SELECT
    *,
    100 * (loans - expected_loans) / nullif(expected_loans, 0) AS change_pct,
    CASE
        WHEN expected_loans IS NULL THEN 'NO HISTORY'
        WHEN loans = 0 AND expected_loans > 0 THEN 'ALERT'
        WHEN 4 * abs(loans - expected_loans) > expected_loans THEN 'WARNING'
        ELSE 'STABLE'
    END AS severity
FROM compared
