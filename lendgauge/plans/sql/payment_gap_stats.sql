SELECT
    loan_status,
    term,
    count(*) AS loans,
    count(gap) AS dated_loans,
    min(gap)::INTEGER AS min_gap_days,
    median(gap::DOUBLE) AS median_gap_days,
    max(gap)::INTEGER AS max_gap_days,
    count(*) FILTER (gap < 0) AS paid_before_issue,
    count(*) FILTER (gap < 365) AS within_a_year,
    count(*) FILTER (total_payment < loan_amount) AS underpaid_loans
FROM book
GROUP BY loan_status, term
