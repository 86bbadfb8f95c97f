SELECT
    TRY_CAST(l.id AS BIGINT) AS id, file_id, extract_date, issue_date, loan_status,
    TRY_CAST(loan_amount AS INTEGER) AS loan_amount,
    TRY_CAST(total_payment AS INTEGER) AS total_payment
FROM typed_lines l
JOIN extract_files USING (file_id)
WHERE is_data AND verdict = 'loaded'
QUALIFY 1 = row_number() OVER (
    PARTITION BY TRY_CAST(l.id AS BIGINT) ORDER BY extract_date DESC, file_id DESC, line_no DESC
)
