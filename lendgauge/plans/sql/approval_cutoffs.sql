WITH stepped AS (
    SELECT
        *,
        if(
            regexp_full_match(sub_grade, '[A-G][1-5]'),
            5 * (ascii(sub_grade) - ascii('A')) + try_cast(sub_grade[2] AS INTEGER), 0
        ) AS step
    FROM book
),
cutoffs AS (
    SELECT DISTINCT step, sub_grade AS last_approved FROM stepped WHERE step > 0
),
outcomes AS (
    SELECT
        c.step, last_approved,
        count(*) AS approved_loans,
        100e0 * count(*) / (SELECT all_loans FROM whole) AS approval_rate_pct,
        sum(lent)::BIGINT AS funded,
        100 * avg(bad) AS default_rate_pct,
        sum(paid - lent)::BIGINT AS margin,
        (margin - (SELECT sum(paid - lent) FROM book))::BIGINT AS margin_impact_usd
    FROM cutoffs c
    JOIN stepped s ON s.step <= c.step
    GROUP BY c.step, last_approved
)
SELECT *, margin = (SELECT max(margin) FROM outcomes) AS is_best FROM outcomes
