SELECT song_id, avg(duration_sec) AS avg_duration_sec, count(*) AS play_count, title, artist
FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
GROUP BY song_id, title, artist
