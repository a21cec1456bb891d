WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (song_id IS NULL) AS null_song,
        count(*) FILTER (played_at IS NULL) AS null_time,
        count(*) FILTER (duration_sec IS NULL) AS null_duration,
        count(*) FILTER (
            NOT regexp_full_match(user_id, '[0-9a-f]{8}')
            OR NOT regexp_full_match(song_id, '[0-9a-f]{8}')
        ) AS malformed_id,
        count(song_id) FILTER (song_id NOT IN (SELECT song_id FROM songs_metadata)) AS unknown_song,
        count(*) FILTER (played_at::DATE > '2025-04-01') AS future_time,
        count(*) FILTER (played_at::DATE < '2025-03-02') AS stale_time,
        count(*) FILTER (duration_sec < 12 OR duration_sec > 300) AS odd_duration,
        count(*) - count(DISTINCT (user_id, song_id, played_at, duration_sec)) AS repeated_row
    FROM listening_logs
)
SELECT check_name, failing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failing_rows)
