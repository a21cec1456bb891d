WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, genre) AS genre_plays
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS total_plays, count(DISTINCT song_id) AS distinct_songs,
    count(DISTINCT played_at::DATE) AS active_days, max(played_at) AS last_played_at,
    avg(duration_sec) AS avg_duration_sec,
    first(genre ORDER BY genre_plays DESC, genre NULLS LAST) AS favorite_genre,
    max(genre_plays) / count(*) AS loyalty_score,
    count(*) FILTER (mood = 'Sad') / count(*) AS sad_share,
    count(*) FILTER (hour(played_at) < 5) / count(*) AS night_play_ratio
FROM plays
GROUP BY user_id
