SELECT
    selection_id,
    row_number() OVER (
        PARTITION BY selection_id ORDER BY issue_date, id, total_payment, loan_amount, loan_status
    )::INTEGER AS row_no,
    id, issue_date, loan_status,
    loan_amount AS funded_amount,
    total_payment AS amount_received
FROM selected
QUALIFY row_no <= 100
