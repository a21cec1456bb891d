WITH inserted AS (
    SELECT user_id, song_id, played_at, duration_sec FROM incoming_plays
    EXCEPT
    SELECT user_id, song_id, played_at, duration_sec FROM listening_logs
)
SELECT played_at::DATE AS play_date, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_inserted, count(*) AS rows_after
FROM (
    SELECT played_at, false AS is_new FROM listening_logs
    UNION ALL
    SELECT played_at, true FROM inserted
)
GROUP BY play_date
