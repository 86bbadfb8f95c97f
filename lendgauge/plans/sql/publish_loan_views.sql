SELECT
    count(*) AS total_loan_applications,
    coalesce(sum(lent), 0)::BIGINT AS total_funded_amount,
    coalesce(sum(paid), 0)::BIGINT AS total_amount_received,
    total_amount_received - total_funded_amount AS net_cash_margin,
    100 * avg(int_rate) AS avg_interest_rate,
    100 * avg(dti) AS avg_dti,
    100 * avg(bad) AS default_rate_pct,
    count(DISTINCT loan_status) AS distinct_statuses,
    min(issue_date) AS first_issue_date,
    max(issue_date) AS last_issue_date,
    count(*) - count(issue_date) AS null_issue_dates
FROM book
