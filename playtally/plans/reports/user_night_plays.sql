SELECT user_id, count(*) AS total_plays, count(*) FILTER (hour(played_at) < 5) AS night_plays
FROM listening_logs
WHERE user_id IS NOT NULL
GROUP BY user_id
