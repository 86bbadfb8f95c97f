WITH weekly AS (
    SELECT date_trunc('week', submitted_at)::DATE AS week_start, grade, 0 AS was, count(*) AS now
    FROM requests
    WHERE grade IS NOT NULL
    GROUP BY ALL
),
usual AS (
    SELECT unnest((SELECT list(DISTINCT week_start) FROM weekly)), grade, count(*), 0
    FROM book
    WHERE grade IS NOT NULL
    GROUP BY grade
),
counts AS (
    SELECT week_start, sum(was) AS was, sum(now) AS now
    FROM (SELECT * FROM weekly UNION ALL SELECT * FROM usual)
    GROUP BY week_start, grade
),
raised AS (
    SELECT *, was / sum(was) OVER w + 0.0001 AS b0, now / sum(now) OVER w + 0.0001 AS c0
    FROM counts
    WINDOW w AS (PARTITION BY week_start)
    QUALIFY sum(was) OVER w > 0
),
shares AS (
    SELECT *, b0 / sum(b0) OVER w AS b, c0 / sum(c0) OVER w AS c
    FROM raised
    WINDOW w AS (PARTITION BY week_start)
)
SELECT
    week_start,
    sum(now)::BIGINT AS applications,
    round(sum((c - b) * ln(c / b)), 4) AS psi,
    CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.1 THEN 'WARNING' ELSE 'STABLE' END AS severity
FROM shares
GROUP BY week_start
