SELECT
    dimension,
    segment,
    row_number() OVER (
        PARTITION BY dimension
        ORDER BY
            CASE
                WHEN dimension = 'issue_month' THEN month(try_strptime(segment, '%B'))
                WHEN dimension = 'emp_length' THEN list_position([
                    '< 1 year', '1 year', '2 years', '3 years', '4 years', '5 years', '6 years',
                    '7 years', '8 years', '9 years', '10+ years'
                ], segment)
                WHEN dimension IN ('purpose', 'home_ownership') THEN -loans
            END NULLS LAST,
            segment
    )::INTEGER AS sort_order,
    loans AS total_loan_applications,
    funded_amount AS total_funded_amount,
    amount_received AS total_amount_received
FROM segments
WHERE dimension IN ('issue_month', 'address_state', 'term', 'emp_length', 'purpose', 'home_ownership')
