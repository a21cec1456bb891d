SELECT DISTINCT user_id, song_id, played_at, duration_sec, title, artist, genre, mood,
    played_at::DATE AS play_date
FROM incoming_plays LEFT JOIN songs_metadata USING (song_id)
WHERE played_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
