WITH counted AS (
    SELECT *
    FROM book
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, id
        ORDER BY total_payment DESC NULLS LAST, bad DESC, loan_amount DESC NULLS LAST
    ) = 1
),
borrowers AS (
    SELECT count(*) AS loans_held, sum(lent) AS funded, max(bad) AS has_defaulted
    FROM counted
    GROUP BY member_id
)
SELECT
    loans_held,
    count(*) AS borrowers,
    sum(funded)::BIGINT AS funded_amount,
    max(funded)::BIGINT AS largest_exposure,
    100 * avg(has_defaulted) AS defaulted_borrowers_pct
FROM borrowers
GROUP BY loans_held
