WITH fielded AS (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(
                ',' || if(line_no = 1, ltrim(line_text, chr(65279)), line_text),
                ',("(?:[^"]|"")*"|[^,]*)',
                1
            )
        ] AS fields
    FROM extract_lines
)
SELECT l.*, h.fields AS header, l.line_no > 1 AND l.line_text != '' AS is_data
FROM fielded l
LEFT JOIN fielded h ON h.file_id = l.file_id AND h.line_no = 1 AND h.line_text != ''
