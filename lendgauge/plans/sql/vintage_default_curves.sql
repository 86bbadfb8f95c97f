WITH serviced AS (
    SELECT
        min(issue_period) AS issue_month,
        date_diff('month', issue_month, min(effective_at) FILTER (feed.loan_status = 'Charged Off')::DATE)
            AS default_age
    FROM book
    JOIN feed ON loan_id = id
    WHERE issue_date IS NOT NULL
    GROUP BY id
)
SELECT
    issue_month,
    age::INTEGER AS months_on_book,
    count(*) AS cohort_loans,
    count(*) FILTER (default_age <= age) AS charged_off_loans,
    100e0 * charged_off_loans / cohort_loans AS cumulative_default_pct
FROM serviced
JOIN range(61) ages (age) ON issue_month + to_months(age::INTEGER) <= (SELECT max(effective_at) FROM feed)
GROUP BY issue_month, age
