SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(address_state) = 0, 'address_state', NULL),
        if(grouping(grade) = 0, 'grade', NULL),
        if(grouping(purpose) = 0, 'purpose', NULL),
        if(grouping(term) = 0, 'term', NULL)
    ), ''), 'total') AS grouped_by,
    address_state, grade, purpose, term,
    count(*) AS applications,
    sum(bad)::BIGINT AS charged_off_loans,
    sum(lent)::BIGINT AS funded_amount,
    sum(paid)::BIGINT AS amount_received,
    100 * avg(int_rate) AS avg_interest_rate,
    100 * avg(dti) AS avg_dti
FROM book
GROUP BY CUBE (address_state, grade, purpose, term)
HAVING count(*) > 0
