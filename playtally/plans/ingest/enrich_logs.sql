SELECT user_id, l.song_id, played_at, duration_sec, title, artist, genre, mood,
    s.song_id IS NOT NULL AS in_catalog, played_at::DATE AS play_date,
    hour(played_at)::INT AS play_hour, (DATE '2025-04-01' - played_at::DATE)::INT AS days_before
FROM listening_logs AS l LEFT JOIN songs_metadata AS s ON l.song_id = s.song_id
