SELECT
    file_id, line_no, verdict, TRY_CAST(id AS BIGINT) AS id, emp_title, issue_date, term, loan_status,
    TRY_CAST(int_rate AS DOUBLE) AS int_rate,
    TRY_CAST(loan_amount AS INTEGER) AS loan_amount,
    TRY_CAST(total_payment AS INTEGER) AS total_payment
FROM typed_lines
WHERE is_data AND verdict = 'loaded'
UNION ALL BY NAME
SELECT file_id, line_no, verdict FROM typed_lines WHERE is_data AND verdict != 'loaded'
