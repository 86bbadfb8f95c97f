WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY funded_amount DESC, segment) AS place
    FROM segments
),
lists (title, source, top_n) AS (
    SELECT 'States', 'address_state', unnest([1, 3, 5, 10])
    UNION ALL SELECT 'Purposes', 'purpose', unnest([1, 3, 5])
    UNION ALL SELECT 'Grades', 'grade', unnest([1, 3])
)
SELECT
    title AS dimension,
    top_n,
    coalesce(string_agg(segment, ', ' ORDER BY place), '') AS members,
    coalesce(100e0 * sum(funded_amount) / nullif((SELECT all_lent FROM whole), 0), 0)
        AS share_of_funded_pct
FROM lists
LEFT JOIN ranked ON ranked.dimension = source AND place <= top_n
GROUP BY title, top_n
