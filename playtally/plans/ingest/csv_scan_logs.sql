WITH split AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}') THEN [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM log_csv_lines
    WHERE line_no > 1
)
SELECT file_name, line_no, fields[1] AS user_id, fields[2] AS song_id,
    CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND fields[3] NOT LIKE '0000%' THEN try_cast(fields[3] AS TIMESTAMP) END AS played_at,
    CASE WHEN regexp_full_match(fields[4], '-?\d+')
        THEN try_cast(fields[4] AS INT) END AS duration_sec,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN fields[3] IS NOT NULL AND played_at IS NULL THEN 'bad_value'
        WHEN fields[4] IS NOT NULL AND duration_sec IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM split
