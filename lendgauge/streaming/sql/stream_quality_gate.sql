WITH checked AS (
    SELECT
        issue_date,
        loan_amount IS NULL OR total_payment IS NULL OR int_rate IS NULL OR dti IS NULL
            OR issue_date IS NULL OR loan_status IS NULL OR term IS NULL AS incomplete,
        loan_status IS NOT NULL AND loan_quality = 'Unclassified' AS unknown_status,
        greatest(int_rate, dti) > 1.5 AS wrong_unit,
        least(loan_amount, total_payment, installment, annual_income) < 0 AS negative
    FROM book
)
SELECT
    issue_date,
    count(*) AS loans,
    count(*) FILTER (incomplete) AS incomplete_rows,
    count(*) FILTER (unknown_status) AS unknown_status_rows,
    count(*) FILTER (wrong_unit) AS wrong_unit_rows,
    count(*) FILTER (negative) AS negative_rows,
    count(*) FILTER (incomplete OR unknown_status OR wrong_unit OR negative) AS rejected_rows,
    if(rejected_rows = 0, 'PASSED', 'FAILED') AS gate_status
FROM checked
GROUP BY issue_date
