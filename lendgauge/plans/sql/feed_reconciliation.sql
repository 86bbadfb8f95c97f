SELECT
    CASE WHEN b.id IS NULL THEN 'feed' WHEN s.loan_id IS NULL THEN 'book' ELSE 'both' END AS found_in,
    b.loan_status AS book_status,
    s.loan_status AS feed_status,
    count(*) AS loans,
    count(*) FILTER (b.grade != s.grade) AS grade_conflicts,
    count(*) FILTER (b.total_payment != s.total_payment) AS payment_conflicts,
    coalesce(sum(s.total_payment::BIGINT - b.total_payment), 0)::BIGINT AS payment_gap_usd
FROM book b
FULL JOIN latest_state s ON s.loan_id = b.id
GROUP BY ALL
