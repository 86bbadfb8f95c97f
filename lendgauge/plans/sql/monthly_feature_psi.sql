WITH dated AS (
    SELECT
        dimension AS feature, segment, issue_period,
        issue_period < (SELECT min(issue_period) + INTERVAL 6 MONTH FROM book) AS is_baseline
    FROM attributed
    WHERE segment IS NOT NULL AND dimension IN (
        'grade', 'term', 'purpose', 'home_ownership', 'verification_status', 'address_state'
    )
),
counts AS (
    SELECT
        issue_month, later.feature, segment,
        count(*) FILTER (is_baseline) AS was, count(*) FILTER (NOT is_baseline) AS now
    FROM (SELECT DISTINCT feature, issue_period AS issue_month FROM dated WHERE NOT is_baseline) later
    JOIN dated ON dated.feature = later.feature AND (is_baseline OR issue_period = issue_month)
    GROUP BY ALL
),
raised AS (
    SELECT *, was / sum(was) OVER w + 0.0001 AS b0, now / sum(now) OVER w + 0.0001 AS c0
    FROM counts
    WINDOW w AS (PARTITION BY issue_month, feature)
    QUALIFY sum(was) OVER w > 0
),
shares AS (
    SELECT *, b0 / sum(b0) OVER w AS b, c0 / sum(c0) OVER w AS c
    FROM raised
    WINDOW w AS (PARTITION BY issue_month, feature)
)
SELECT
    issue_month,
    feature,
    sum(now)::BIGINT AS loans,
    round(sum((c - b) * ln(c / b)), 4) AS psi,
    CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.1 THEN 'WARNING' ELSE 'STABLE' END AS severity
FROM shares
GROUP BY issue_month, feature
