WITH plays AS (
    SELECT DISTINCT *, played_at + to_seconds(duration_sec) AS ended_at
    FROM listening_logs
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND duration_sec > 0
), met AS (
    SELECT a.user_id, a.played_at, count(*) AS touching,
        count(*) FILTER (b.played_at <= a.played_at) AS running
    FROM plays AS a
    JOIN plays AS b
        ON a.user_id = b.user_id AND a.played_at < b.ended_at AND b.played_at < a.ended_at
    GROUP BY a.user_id, a.song_id, a.played_at, a.duration_sec
)
SELECT user_id, count(*) AS total_plays, count(*) FILTER (touching > 1) AS overlapping_plays,
    max(running) AS max_concurrent,
    first(played_at ORDER BY running DESC, played_at) AS first_peak_at
FROM met
GROUP BY user_id
HAVING max(running) > 1
