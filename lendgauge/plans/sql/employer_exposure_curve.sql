WITH employers AS (
    SELECT emp_title, sum(lent)::BIGINT AS funded FROM book WHERE emp_title IS NOT NULL GROUP BY ALL
)
SELECT
    emp_title,
    row_number() OVER w AS exposure_rank,
    funded AS funded_amount,
    100e0 * funded / nullif(all_lent, 0) AS share_of_funded_pct,
    100e0 * sum(funded) OVER w / nullif(all_lent, 0) AS cum_funded_pct,
    100e0 * row_number() OVER w / count(*) OVER () AS cum_segment_pct
FROM whole, employers
WINDOW w AS (ORDER BY funded DESC, emp_title)
