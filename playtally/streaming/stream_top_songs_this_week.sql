SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id NULLS LAST))::INT AS chart_position,
    song_id, title, artist, genre, count(*) AS play_count, avg(duration_sec) AS avg_duration_sec
FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
WHERE played_at >= '2025-03-26'
GROUP BY song_id, title, artist, genre
QUALIFY chart_position <= 10
