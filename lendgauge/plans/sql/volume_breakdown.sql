SELECT
    address_state,
    count(*) AS total_loan_applications,
    sum(lent)::BIGINT AS total_funded_amount,
    sum(paid)::BIGINT AS total_amount_received
FROM book
WHERE address_state IS NOT NULL
GROUP BY address_state
