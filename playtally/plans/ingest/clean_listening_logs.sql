SELECT *, count(*) AS copies
FROM (
    SELECT lower(trim(user_id, ' ')) AS user_id, lower(trim(song_id, ' ')) AS song_id, played_at,
        duration_sec
    FROM listening_logs
)
WHERE regexp_full_match(user_id, '[0-9a-f]{8}') AND regexp_full_match(song_id, '[0-9a-f]{8}')
    AND played_at IS NOT NULL AND coalesce(duration_sec, 0) >= 0
GROUP BY user_id, song_id, played_at, duration_sec
