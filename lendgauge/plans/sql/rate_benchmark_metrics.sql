WITH scoped AS (
    SELECT unnest(['all', 'term: ' || term]) AS scope, int_rate AS score, bad
    FROM book
    WHERE int_rate BETWEEN 0 AND 1
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY scope ORDER BY score)
            + (count(*) OVER (PARTITION BY scope, score) - 1) / 2 AS mean_rank,
        avg(bad) OVER (PARTITION BY scope ORDER BY score DESC) AS precision_from_here
    FROM scoped
    WHERE scope IS NOT NULL
)
SELECT
    scope,
    count(*) AS loans,
    (sum(bad * mean_rank) - sum(bad) * (sum(bad) + 1) / 2)
        / nullif(sum(bad) * sum(1 - bad), 0) AS roc_auc,
    avg(precision_from_here) FILTER (bad = 1) AS pr_auc,
    avg((score - bad) ** 2) AS brier_score,
    count(*) FILTER (bad = 0 AND score <= 0.15) AS tn,
    count(*) FILTER (bad = 0 AND score > 0.15) AS fp,
    count(*) FILTER (bad = 1 AND score <= 0.15) AS fn,
    count(*) FILTER (bad = 1 AND score > 0.15) AS tp,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM ranked
GROUP BY scope
