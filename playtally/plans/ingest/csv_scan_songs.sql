WITH split AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') THEN [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM song_csv_lines
    WHERE line_no > 1
)
SELECT file_name, line_no, fields[1] AS song_id, fields[2] AS title, fields[3] AS artist,
    fields[4] AS genre, fields[5] AS mood,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN fields[1] IS NULL THEN 'no_id'
        WHEN row_number() OVER (PARTITION BY fields[1] ORDER BY file_name, line_no) > 1
            THEN 'repeated_id'
        ELSE 'ok'
    END AS status
FROM split
