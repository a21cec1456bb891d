WITH plays AS (
    SELECT user_id, song_id, played_at::DATE AS play_date,
        min(played_at::DATE) OVER (PARTITION BY user_id) AS user_since,
        min(played_at::DATE) OVER (PARTITION BY user_id, song_id) AS heard_since
    FROM listening_logs
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL
)
SELECT play_date, count(*) AS play_count, count(DISTINCT user_id) AS daily_listeners,
    (
        SELECT count(DISTINCT user_id) FROM plays AS week
        WHERE week.play_date BETWEEN today.play_date - 6 AND today.play_date
    ) AS weekly_listeners,
    count(DISTINCT user_id) FILTER (user_since = play_date) AS new_listeners,
    count(DISTINCT (user_id, song_id)) FILTER (heard_since = play_date AND song_id IS NOT NULL)
        AS first_listens
FROM plays AS today
GROUP BY play_date
