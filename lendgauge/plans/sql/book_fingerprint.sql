SELECT
    (SELECT count(*) FROM (DESCRIBE loans))::INTEGER AS column_count,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    row_count - distinct_ids AS duplicate_ids,
    coalesce(sum(loan_amount), 0)::BIGINT AS funded,
    coalesce(sum(total_payment), 0)::BIGINT AS received,
    (SELECT count(*) = 24 FROM (DESCRIBE loans)) AS is_verified
FROM loans
