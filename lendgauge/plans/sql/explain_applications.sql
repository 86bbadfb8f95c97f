WITH factors AS (
    SELECT
        application_id,
        [f FOR f IN [
            if(int_rate > 0.15, 'high_rate', NULL),
            if(dti > 0.20, 'high_dti', NULL),
            if(term LIKE '%60%', 'long_term', NULL),
            if(upper(grade) IN ('D', 'E', 'F', 'G'), 'subprime_grade', NULL),
            if(replace(lower(purpose), '_', ' ') LIKE '%small business%', 'small_business', NULL)
        ] IF f IS NOT NULL] AS against,
        [f FOR f IN [
            if(int_rate < 0.09, 'low_rate', NULL),
            if(dti < 0.10, 'low_dti', NULL),
            if(term LIKE '%36%' AND term NOT LIKE '%60%', 'short_term', NULL),
            if(upper(grade) IN ('A', 'B'), 'prime_grade', NULL)
        ] IF f IS NOT NULL] AS in_favour
    FROM requests
)
SELECT
    application_id,
    if(against = [], 'No severe risk anomalies detected', array_to_string(against, ','))
        AS risk_drivers,
    if(in_favour = [], 'Standard underwriting baseline', array_to_string(in_favour, ','))
        AS mitigating_factors,
    len(against)::INTEGER AS driver_count,
    len(in_favour)::INTEGER AS mitigant_count
FROM factors
