WITH staged AS (
    SELECT *, coalesce(loan_status IN ('Fully Paid', 'Charged Off'), false) AS is_closed FROM book
),
experience AS (
    SELECT
        grouping(term, grade) > 0 AS is_book, term, grade,
        count(*) FILTER (NOT is_closed) AS open_loans,
        (sum(lent) FILTER (NOT is_closed))::BIGINT AS open_funded,
        count(*) FILTER (is_closed) AS closed_loans,
        100 * avg(bad) FILTER (is_closed) AS frequency,
        100 - 100e0 * sum(bad * paid) / nullif(sum(bad * lent), 0) AS severity
    FROM staged
    GROUP BY GROUPING SETS ((term, grade), ())
)
SELECT
    own.term, own.grade, own.open_loans, own.open_funded, own.closed_loans,
    if(own.closed_loans >= 100, 'own', 'book') AS basis,
    if(basis = 'own', own.frequency, overall.frequency) AS default_probability_pct,
    if(basis = 'own', own.severity, overall.severity) AS loss_given_default_pct,
    if(
        default_probability_pct = 0, 0,
        own.open_funded * default_probability_pct / 100 * loss_given_default_pct / 100
    ) AS expected_loss_usd
FROM experience own
JOIN experience overall ON overall.is_book AND NOT own.is_book
WHERE own.open_loans > 0
