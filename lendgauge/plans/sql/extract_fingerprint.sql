WITH amounts AS (
    SELECT *, is_data AND len(fields) = len(header) AS is_whole FROM judged_lines
),
measured AS (
    SELECT
        file_id,
        coalesce(max(len(header)), 0)::INTEGER AS column_count,
        count(*) FILTER (is_data) AS row_count,
        coalesce(
            sum(TRY_CAST(loan_amount AS INTEGER))
                FILTER (is_whole AND regexp_full_match(loan_amount, '-?\d+')),
            0
        )::BIGINT AS funded,
        coalesce(
            sum(TRY_CAST(total_payment AS INTEGER))
                FILTER (is_whole AND regexp_full_match(total_payment, '-?\d+')),
            0
        )::BIGINT AS received
    FROM amounts
    GROUP BY file_id
)
SELECT
    file_id, column_count, row_count, funded, received,
    CASE
        WHEN row_count IS NULL THEN 'missing'
        WHEN file_name IS NULL THEN 'unlisted'
        WHEN column_count != 24 OR declared_rows != row_count OR declared_funded != funded
            OR declared_received != received THEN 'mismatch'
        ELSE 'verified'
    END AS verdict
FROM measured
FULL JOIN extract_files USING (file_id)
