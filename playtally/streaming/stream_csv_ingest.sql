WITH split AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}') THEN [
            if(f[1] = '"', f[2:-2], f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM log_csv_lines
), judged AS (
    SELECT file_name, line_no,
        fields[3] = ''
            OR regexp_full_match(fields[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND fields[3] NOT LIKE '0000%' AND try_cast(fields[3] AS TIMESTAMP) IS NOT NULL
            AS good_time,
        fields[4] = ''
            OR regexp_full_match(fields[4], '-?\d+') AND try_cast(fields[4] AS INT) IS NOT NULL
            AS good_duration
    FROM split
)
SELECT file_name,
    count(*) FILTER (line_no > 1 AND good_time AND good_duration) AS loaded_lines,
    count(*) FILTER (line_no > 1 AND NOT (good_time AND good_duration)) AS bad_value_lines,
    count(*) FILTER (line_no > 1 AND good_time IS NULL) AS malformed_lines
FROM judged
GROUP BY file_name
