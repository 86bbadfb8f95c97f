WITH files AS (
    SELECT
        file_id,
        CASE
            WHEN bool_or(verdict = 'missing_columns') THEN 'missing_columns'
            WHEN bool_or(is_data AND verdict != 'loaded') THEN 'bad_lines'
            ELSE 'loaded'
        END AS status
    FROM typed_lines
    GROUP BY file_id
)
SELECT
    f.file_id,
    status,
    count(line_no) AS row_count,
    count(DISTINCT loan_status) AS distinct_statuses,
    count(line_no) - count(issue_date) AS null_issue_dates,
    min(issue_date) AS first_issue_date,
    max(issue_date) AS last_issue_date
FROM files f
LEFT JOIN typed_lines l ON l.file_id = f.file_id AND is_data AND status = 'loaded'
GROUP BY f.file_id, status
