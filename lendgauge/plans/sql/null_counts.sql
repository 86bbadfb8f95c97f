WITH counted AS (
    SELECT
        count(*) AS all_loans,
        count(COLUMNS(* EXCLUDE (issue_period, loan_quality, bad, lent, paid, gap)))
    FROM book
)
SELECT
    column_name,
    all_loans - filled AS null_count,
    100e0 * null_count / greatest(all_loans, 1) AS null_pct
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (all_loans)) INTO NAME column_name VALUE filled)
