WITH plays AS (
    SELECT song_id, played_at::DATE AS play_date, user_id,
        count(*) OVER (PARTITION BY song_id, played_at::DATE, user_id) AS by_user
    FROM listening_logs
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND played_at IS NOT NULL
), daily AS (
    SELECT song_id, play_date, count(*) AS play_count, count(DISTINCT user_id) AS listeners,
        max(by_user) / count(*) AS top_listener_share,
        (
            SELECT count(*) FROM plays AS earlier
            WHERE earlier.song_id = today.song_id
                AND earlier.play_date BETWEEN today.play_date - 7 AND today.play_date - 1
        ) / 7 AS usual_plays
    FROM plays AS today
    GROUP BY song_id, play_date
)
SELECT * FROM daily
WHERE play_count >= 10 AND play_count >= 3 * usual_plays
    AND play_date BETWEEN '2025-03-26' AND '2025-04-01'
