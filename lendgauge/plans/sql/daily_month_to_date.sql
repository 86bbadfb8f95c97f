WITH stretches AS (
    SELECT today.d AS calendar_date, date_diff('month', other.d, today.d) AS age, other.*
    FROM issue_days today
    JOIN issue_days other
        ON day(other.d) <= day(today.d) AND date_diff('month', other.d, today.d) IN (0, 1)
)
SELECT
    calendar_date,
    sum(n) FILTER (age = 0)::BIGINT AS mtd_applications,
    coalesce(sum(lent) FILTER (age = 0), 0)::BIGINT AS mtd_funded,
    coalesce(sum(paid) FILTER (age = 0), 0)::BIGINT AS mtd_received,
    100 * sum(rates) FILTER (age = 0) / sum(rated) FILTER (age = 0) AS mtd_avg_rate,
    coalesce(sum(n) FILTER (age = 1), 0)::BIGINT AS pmtd_applications,
    coalesce(sum(lent) FILTER (age = 1), 0)::BIGINT AS pmtd_funded,
    coalesce(sum(paid) FILTER (age = 1), 0)::BIGINT AS pmtd_received,
    100 * sum(rates) FILTER (age = 1) / sum(rated) FILTER (age = 1) AS pmtd_avg_rate,
    100e0 * (mtd_applications - pmtd_applications)
        / nullif(pmtd_applications, 0) AS mom_applications_pct,
    100e0 * (mtd_funded - pmtd_funded) / nullif(pmtd_funded, 0) AS mom_funded_pct
FROM stretches
GROUP BY calendar_date
