SELECT user_id, song_id, count(*) AS play_count, min(played_at) AS first_played_at,
    max(played_at) AS last_played_at,
    coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0)::BIGINT AS listen_sec
FROM listening_logs
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY user_id, song_id
