SELECT song_id, title, artist, genre, count(*) AS play_count
FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
WHERE DATE '2025-04-01' - played_at::DATE < 7
GROUP BY song_id, title, artist, genre
ORDER BY play_count DESC, song_id NULLS LAST
LIMIT 10
