SELECT
    CASE date_diff('month', issue_date, (SELECT max(issue_date) FROM book))
        WHEN 0 THEN 'MTD'
        WHEN 1 THEN 'PMTD'
    END AS period,
    *
FROM grid
WHERE period IS NOT NULL
