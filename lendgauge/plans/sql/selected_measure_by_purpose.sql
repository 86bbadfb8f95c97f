WITH charted AS (
    SELECT
        selection_id,
        purpose,
        CASE
            WHEN measure_name IN ('Total Funded Amount', 'Total Amount Received') THEN measure_name
            ELSE 'Total Loan Applications'
        END AS title,
        sum(
            CASE measure_name
                WHEN 'Total Funded Amount' THEN lent
                WHEN 'Total Amount Received' THEN paid
                ELSE 1
            END
        )::BIGINT AS amount
    FROM selected
    WHERE purpose IS NOT NULL
    GROUP BY selection_id, purpose, title
)
SELECT
    selection_id, purpose, title AS measure_name, amount AS measure_value,
    CASE
        WHEN title = 'Total Loan Applications' THEN NULL
        WHEN amount >= 1000000000 THEN '$' || round(amount * 0.000000001, 2) || 'B'
        WHEN amount >= 1000000 THEN '$' || round(amount * 0.000001, 2) || 'M'
        WHEN amount >= 1000 THEN '$' || round(amount * 0.001, 2) || 'K'
        ELSE '$' || amount
    END AS short_label
FROM charted
