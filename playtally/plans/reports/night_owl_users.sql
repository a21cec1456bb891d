SELECT user_id, count(*) FILTER (hour(played_at) < 5) AS night_plays, count(*) AS total_plays,
    night_plays / total_plays AS night_play_ratio
FROM listening_logs
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING 10 * night_plays > 3 * total_plays
