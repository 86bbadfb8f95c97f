SELECT
    dimension,
    count(segment) AS shown_loans,
    count(*) - count(segment) AS unassigned_loans,
    sum(if(segment IS NULL, 0, lent))::BIGINT AS shown_funded,
    sum(if(segment IS NULL, lent, 0))::BIGINT AS unassigned_funded,
    100e0 * count(segment) / count(*) AS coverage_pct
FROM attributed
WHERE dimension NOT IN ('sub_grade', 'verification_status', 'income_quintile')
GROUP BY dimension
