WITH payments AS (
    SELECT
        issue_period, bad, coalesce(installment, 0) AS due,
        unnest(generate_series(1, try_cast(split_part(term, ' ', 1) AS INTEGER))) AS payment_no
    FROM book
    WHERE regexp_full_match(term, '\d{1,3} months') AND issue_period IS NOT NULL
)
SELECT
    (issue_period + to_months(payment_no))::DATE AS due_month,
    count(*) AS loans,
    sum(due) AS instalments_due,
    sum(due * bad) AS due_from_charged_off
FROM payments
GROUP BY due_month
