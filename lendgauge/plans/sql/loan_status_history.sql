WITH settled AS (
    SELECT loan_id, effective_at, arg_max(loan_status, update_id) AS loan_status
    FROM feed
    WHERE loan_status IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM settled
    QUALIFY loan_status IS DISTINCT FROM lag(loan_status) OVER (PARTITION BY loan_id ORDER BY effective_at)
)
SELECT
    loan_id,
    row_number() OVER w AS version_no,
    loan_status,
    effective_at AS valid_from,
    lead(effective_at) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY loan_id ORDER BY effective_at)
