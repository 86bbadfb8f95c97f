WITH filled AS (
    SELECT
        id,
        bad AS label,
        coalesce(loan_amount, median(loan_amount::DOUBLE) OVER ()) AS loan_amount,
        coalesce(int_rate, median(int_rate::DOUBLE) OVER ()) AS int_rate,
        coalesce(annual_income, median(annual_income::DOUBLE) OVER ()) AS annual_income,
        coalesce(dti, median(dti::DOUBLE) OVER ()) AS dti,
        coalesce(installment, median(installment::DOUBLE) OVER ()) AS installment,
        coalesce(term, (
            SELECT term FROM book
            GROUP BY 1 ORDER BY count(term) DESC, 1 LIMIT 1
        )) AS term,
        coalesce(grade, (
            SELECT grade FROM book
            GROUP BY 1 ORDER BY count(grade) DESC, 1 LIMIT 1
        )) AS grade,
        coalesce(home_ownership, (
            SELECT home_ownership FROM book
            GROUP BY 1 ORDER BY count(home_ownership) DESC, 1 LIMIT 1
        )) AS home_ownership,
        coalesce(verification_status, (
            SELECT verification_status FROM book
            GROUP BY 1 ORDER BY count(verification_status) DESC, 1 LIMIT 1
        )) AS verification_status,
        coalesce(purpose, (
            SELECT purpose FROM book
            GROUP BY 1 ORDER BY count(purpose) DESC, 1 LIMIT 1
        )) AS purpose
    FROM book
)
SELECT
    id,
    label,
    coalesce(
        (loan_amount - avg(loan_amount) OVER ()) / nullif(stddev_pop(loan_amount) OVER (), 0),
        0 * loan_amount
    ) AS loan_amount_z,
    coalesce(
        (int_rate - avg(int_rate) OVER ()) / nullif(stddev_pop(int_rate) OVER (), 0),
        0 * int_rate
    ) AS int_rate_z,
    coalesce(
        (annual_income - avg(annual_income) OVER ()) / nullif(stddev_pop(annual_income) OVER (), 0),
        0 * annual_income
    ) AS annual_income_z,
    coalesce(
        (dti - avg(dti) OVER ()) / nullif(stddev_pop(dti) OVER (), 0),
        0 * dti
    ) AS dti_z,
    coalesce(
        (installment - avg(installment) OVER ()) / nullif(stddev_pop(installment) OVER (), 0),
        0 * installment
    ) AS installment_z,
    term, grade, home_ownership, verification_status, purpose
FROM filled
