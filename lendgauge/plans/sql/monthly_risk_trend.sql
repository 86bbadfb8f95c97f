WITH months AS (
    SELECT
        month(issue_date)::INTEGER AS issue_month,
        strftime(issue_date, '%b') AS issue_month_short,
        count(*) AS loans,
        sum(bad)::BIGINT AS charged_off_loans,
        sum(lent)::BIGINT AS funded_amount,
        100 * avg(bad) AS default_rate_pct,
        100 * avg(int_rate) AS avg_interest_rate,
        100 * avg(dti) AS avg_dti
    FROM book
    WHERE issue_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * loans / lag(loans) OVER w - 100 AS loans_mom_pct,
    100 * funded_amount / nullif(lag(funded_amount) OVER w, 0) - 100 AS funded_mom_pct
FROM months
WINDOW w AS (ORDER BY issue_month)
