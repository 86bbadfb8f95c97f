SELECT
    * REPLACE (
        nullif(annual_income, 'nan'::DOUBLE) AS annual_income,
        nullif(dti, 'nan'::DOUBLE) AS dti,
        nullif(installment, 'nan'::DOUBLE) AS installment,
        nullif(int_rate, 'nan'::DOUBLE) AS int_rate
    ),
    date_trunc('month', issue_date)::DATE AS issue_period,
    CASE
        WHEN loan_status IN ('Fully Paid', 'Current') THEN 'Good Loan'
        WHEN loan_status = 'Charged Off' THEN 'Bad Loan'
        ELSE 'Unclassified'
    END AS loan_quality,
    (loan_status IS NOT DISTINCT FROM 'Charged Off')::INTEGER AS bad,
    coalesce(loan_amount, 0)::BIGINT AS lent,
    coalesce(total_payment, 0)::BIGINT AS paid,
    last_payment_date - issue_date AS gap
FROM typed_loans
