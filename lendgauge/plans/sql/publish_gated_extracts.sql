WITH domains AS (
    SELECT
        any_value(allowed_values) FILTER (column_name = 'loan_status') AS statuses,
        any_value(allowed_values) FILTER (column_name = 'term') AS terms,
        any_value(allowed_values) FILTER (column_name = 'grade') AS grades,
        any_value(allowed_values) FILTER (column_name = 'home_ownership') AS homes
    FROM column_rules
),
delivered AS (
    SELECT
        *,
        TRY_CAST(id AS BIGINT) AS loan_id,
        is_data AND len(fields) = len(header) AS is_whole,
        if(regexp_full_match(loan_amount, '-?\d+'), TRY_CAST(loan_amount AS INTEGER), NULL) AS lent,
        if(regexp_full_match(total_payment, '-?\d+'), TRY_CAST(total_payment AS INT), NULL) AS paid,
        is_data AND loan_status IS NOT DISTINCT FROM 'Charged Off' AS is_bad
    FROM typed_lines, domains
),
files AS (
    SELECT
        file_id,
        coalesce(max(len(header)), 0) AS column_count,
        count(*) FILTER (is_data) AS row_count,
        coalesce(sum(lent) FILTER (is_whole), 0) AS funded,
        coalesce(sum(paid) FILTER (is_whole), 0) AS received,
        bool_or(verdict = 'missing_columns' OR is_data AND verdict != 'loaded') AS is_malformed
    FROM delivered
    GROUP BY file_id
),
gates AS (
    SELECT
        file_id,
        concat_ws(
            ',',
            if(
                bool_or(
                    NOT list_contains(terms, term) OR NOT list_contains(grades, grade)
                    OR NOT list_contains(homes, home_ownership)
                ),
                'categorical_domains', NULL
            ),
            if(
                bool_or(is_bad) AND NOT coalesce(
                    sum(paid) FILTER (is_bad) > 0
                    AND sum(paid) FILTER (is_bad) < sum(lent) FILTER (is_bad),
                    false
                ),
                'charged_off_partial_recovery', NULL
            ),
            if(
                bool_or(
                    lent IS NULL OR paid IS NULL OR int_rate IS NULL OR dti IS NULL
                    OR issue_date IS NULL OR loan_status IS NULL OR term IS NULL
                ),
                'kpi_columns_completeness', NULL
            ),
            if(bool_or(NOT list_contains(statuses, loan_status)), 'loan_status_domain', NULL),
            if(
                min(least(
                    lent, paid, TRY_CAST(installment AS DOUBLE), TRY_CAST(annual_income AS DOUBLE)
                )) < 0,
                'non_negative_amounts', NULL
            ),
            if(
                max(greatest(TRY_CAST(int_rate AS DOUBLE), TRY_CAST(dti AS DOUBLE))) > 1.5,
                'rate_fractional_units', NULL
            ),
            if(count(*) > count(DISTINCT loan_id), 'unique_loan_ids', NULL)
        ) AS failures
    FROM delivered
    WHERE is_data
    GROUP BY file_id
),
runs AS (
    SELECT
        file_id, extract_date, failures,
        row_number() OVER (ORDER BY received_at, file_id) AS run_no,
        CASE
            WHEN row_count IS NULL THEN 'missing'
            WHEN column_count != 24 OR declared_rows != row_count OR declared_funded != funded
                OR declared_received != received THEN 'mismatch'
            WHEN is_malformed THEN 'malformed'
            WHEN failures != '' THEN 'gate_failed'
            ELSE 'published'
        END AS outcome
    FROM extract_files
    LEFT JOIN files USING (file_id)
    LEFT JOIN gates USING (file_id)
),
books AS (
    SELECT
        latest.run_no, lent, paid, is_bad,
        source.run_no = latest.run_no AS is_own,
        min(source.run_no) OVER (PARTITION BY latest.run_no, loan_id) = latest.run_no AS is_new
    FROM runs latest
    JOIN runs source ON source.run_no <= latest.run_no AND source.outcome = 'published'
    JOIN delivered ON delivered.file_id = source.file_id AND is_data
    QUALIFY row_number() OVER (
        PARTITION BY latest.run_no, loan_id ORDER BY source.extract_date DESC, source.file_id DESC
    ) = 1
)
SELECT
    file_id, run_no, outcome,
    if(outcome = 'gate_failed', failures, NULL) AS failed_checks,
    count(*) FILTER (is_new) AS inserted_loans,
    count(*) FILTER (is_own AND NOT is_new) AS replaced_loans,
    count(is_own) AS book_loans,
    count(*) FILTER (is_bad) AS book_charged_off,
    coalesce(sum(lent), 0)::BIGINT AS book_funded,
    coalesce(sum(paid), 0)::BIGINT AS book_received
FROM runs
LEFT JOIN books USING (run_no)
GROUP BY file_id, run_no, outcome, failures
