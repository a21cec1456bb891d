SELECT user_id, song_id, count(*) AS play_count,
    (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, song_id))::INT AS song_rank
FROM listening_logs
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY user_id, song_id
QUALIFY song_rank <= 3
