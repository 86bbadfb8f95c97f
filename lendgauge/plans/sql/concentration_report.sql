WITH shares AS (
    SELECT
        CASE dimension
            WHEN 'address_state' THEN 'Geographic (State)'
            WHEN 'purpose' THEN 'Loan Purpose'
            WHEN 'grade' THEN 'Credit Grade'
            WHEN 'term' THEN 'Loan Term'
        END AS title,
        segment,
        100e0 * funded_amount / nullif((SELECT all_lent FROM whole), 0) AS portion
    FROM segments
)
SELECT
    title AS dimension,
    count(*) AS distinct_buckets,
    round(sum(portion ** 2), 2) AS hhi_index,
    CASE
        WHEN sum(portion ** 2) < 1500 THEN 'Diversified (<1500)'
        WHEN sum(portion ** 2) <= 2500 THEN 'Moderate Concentration (1500-2500)'
        ELSE 'High Concentration (>2500)'
    END AS concentration_tier,
    first(segment ORDER BY portion DESC, segment) AS top_bucket,
    round(max(portion), 2) AS top_bucket_share_pct
FROM shares
WHERE title IS NOT NULL AND portion IS NOT NULL
GROUP BY title
