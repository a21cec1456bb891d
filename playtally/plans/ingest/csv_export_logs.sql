SELECT nullif(user_id, '') AS user_id, nullif(song_id, '') AS song_id, played_at, duration_sec
FROM listening_logs
