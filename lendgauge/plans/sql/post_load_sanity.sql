SELECT
    count(*) AS row_count,
    count(DISTINCT loan_status) AS distinct_statuses,
    count(*) - count(issue_date) AS null_issue_dates,
    min(issue_date) AS first_issue_date,
    max(issue_date) AS last_issue_date
FROM book
