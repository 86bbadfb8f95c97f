SELECT
    count(id) AS applications,
    coalesce(sum(lent), 0)::BIGINT AS funded,
    coalesce(sum(paid), 0)::BIGINT AS received,
    coalesce(100 * avg(int_rate), 0) AS avg_rate,
    coalesce(100 * avg(dti), 0) AS avg_dti,
    count(id) FILTER (age = 0) AS mtd_applications,
    coalesce(sum(lent) FILTER (age = 0), 0)::BIGINT AS mtd_funded,
    coalesce(sum(paid) FILTER (age = 0), 0)::BIGINT AS mtd_received,
    coalesce(100 * avg(int_rate) FILTER (age = 0), 0) AS mtd_avg_rate,
    coalesce(100 * avg(dti) FILTER (age = 0), 0) AS mtd_avg_dti,
    count(id) FILTER (age = 1) AS pmtd_applications,
    coalesce(sum(lent) FILTER (age = 1), 0)::BIGINT AS pmtd_funded,
    coalesce(sum(paid) FILTER (age = 1), 0)::BIGINT AS pmtd_received,
    coalesce(100 * avg(int_rate) FILTER (age = 1), 0) AS pmtd_avg_rate,
    coalesce(100 * avg(dti) FILTER (age = 1), 0) AS pmtd_avg_dti,
    100e0 * (mtd_applications - pmtd_applications) / nullif(pmtd_applications, 0)
        AS mom_applications,
    100e0 * (mtd_funded - pmtd_funded) / nullif(pmtd_funded, 0) AS mom_funded,
    100e0 * (mtd_received - pmtd_received) / nullif(pmtd_received, 0) AS mom_received,
    100e0 * (mtd_avg_rate - pmtd_avg_rate) / nullif(pmtd_avg_rate, 0) AS mom_avg_rate,
    100e0 * (mtd_avg_dti - pmtd_avg_dti) / nullif(pmtd_avg_dti, 0) AS mom_avg_dti,
    count(id) FILTER (loan_quality = 'Good Loan') AS good_applications,
    coalesce(sum(lent) FILTER (loan_quality = 'Good Loan'), 0)::BIGINT AS good_funded,
    coalesce(sum(paid) FILTER (loan_quality = 'Good Loan'), 0)::BIGINT AS good_received,
    100e0 * good_applications / nullif(applications, 0) AS good_pct,
    count(id) FILTER (loan_quality = 'Bad Loan') AS bad_applications,
    coalesce(sum(lent) FILTER (loan_quality = 'Bad Loan'), 0)::BIGINT AS bad_funded,
    coalesce(sum(paid) FILTER (loan_quality = 'Bad Loan'), 0)::BIGINT AS bad_received,
    100e0 * bad_applications / nullif(applications, 0) AS bad_pct
FROM (SELECT *, date_diff('month', issue_period, max(issue_period) OVER ()) AS age FROM book)
