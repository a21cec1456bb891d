WITH gaps AS (
    SELECT *, played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS gap
    FROM listening_logs
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 1800 SECOND)
        OVER (PARTITION BY user_id ORDER BY played_at) AS opened
    FROM gaps
)
SELECT user_id, opened::INT AS session_no, min(played_at) AS started_at,
    max(played_at) AS last_played_at, count(*) AS play_count,
    count(DISTINCT song_id) AS distinct_songs,
    coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0)::BIGINT AS listen_sec
FROM numbered
GROUP BY user_id, opened
