WITH sums AS (
    SELECT
        count(*) AS n,
        sum(lent) AS funded,
        sum(paid) AS received,
        sum(bad) AS defaults,
        count(*) FILTER (loan_status IN ('Charged Off', 'Fully Paid')) AS closed,
        sum(bad * lent) AS bad_funded,
        sum(bad * paid) AS bad_received
    FROM book
),
metrics (metric, amount, unit) AS (
    SELECT 'Loans in book', n::DOUBLE, 'count' FROM sums
    UNION ALL SELECT 'Total funded', funded, 'usd' FROM sums
    UNION ALL SELECT 'Total received', received, 'usd' FROM sums
    UNION ALL SELECT 'Net margin', received - funded, 'usd' FROM sums
    UNION ALL SELECT 'Net cash lost to charge-offs', bad_funded - bad_received, 'usd' FROM sums
    UNION ALL SELECT 'Portfolio recovery rate', 100 * received / nullif(funded, 0), 'pct' FROM sums
    UNION ALL SELECT 'Default rate (all loans)', 100 * defaults / nullif(n, 0), 'pct' FROM sums
    UNION ALL
    SELECT 'Default rate (closed loans only)', 100 * defaults / nullif(closed, 0), 'pct' FROM sums
    UNION ALL SELECT 'Open book still amortising', 100 * (n - closed) / nullif(n, 0), 'pct' FROM sums
    UNION ALL
    SELECT 'Recovery on charged-off loans', 100 * bad_received / nullif(bad_funded, 0), 'pct' FROM sums
    UNION ALL
    SELECT
        'Charge-off loss as share of funded',
        100 * (bad_funded - bad_received) / nullif(funded, 0),
        'pct'
    FROM sums
)
SELECT metric, coalesce(amount, 0) AS metric_value, unit FROM metrics
