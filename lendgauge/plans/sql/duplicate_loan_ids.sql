WITH delivered AS (
    SELECT * REPLACE (
        nullif(annual_income, 'nan'::DOUBLE) AS annual_income,
        nullif(dti, 'nan'::DOUBLE) AS dti,
        nullif(installment, 'nan'::DOUBLE) AS installment,
        nullif(int_rate, 'nan'::DOUBLE) AS int_rate
    )
    FROM loans
)
SELECT
    id,
    count(*) AS row_count,
    count(DISTINCT delivered) AS versions,
    coalesce(sum(loan_amount) - max(loan_amount), 0)::BIGINT AS excess_funded,
    coalesce(sum(total_payment) - max(total_payment), 0)::BIGINT AS excess_received
FROM delivered
GROUP BY id
HAVING count(*) > 1
