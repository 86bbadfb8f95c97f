WITH closed AS (SELECT * FROM book WHERE loan_status IN ('Fully Paid', 'Charged Off')),
pairs AS (
    SELECT
        term,
        grade,
        count(*) AS loans,
        sum(lent)::BIGINT AS funded_amount,
        100e0 * sum(bad) / count(*) AS segment_default_pct,
        (SELECT 100 * avg(bad) FROM closed) AS portfolio_default_pct
    FROM closed
    WHERE term IS NOT NULL AND grade IS NOT NULL
    GROUP BY term, grade
    HAVING count(*) >= 100
)
SELECT
    *,
    segment_default_pct - portfolio_default_pct AS excess_default_pp,
    segment_default_pct / nullif(portfolio_default_pct, 0) AS risk_multiple,
    rank() OVER (ORDER BY segment_default_pct DESC)::INTEGER AS risk_rank,
    row_number() OVER (ORDER BY segment_default_pct DESC, term, grade)::INTEGER AS sort_order
FROM pairs
