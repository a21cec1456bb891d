SELECT song_id, count(*) AS play_count, count(DISTINCT user_id) AS listeners,
    min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM listening_logs
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs_metadata)
GROUP BY song_id
