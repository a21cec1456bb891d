WITH favorites AS (
    SELECT user_id, artist
    FROM listening_logs JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL AND artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, song_id, title, artist,
    CASE WHEN heard THEN 3 WHEN mood = 'Happy' THEN 1 ELSE 2 END AS tier
FROM favorites
JOIN songs_metadata USING (artist)
LEFT JOIN (SELECT DISTINCT user_id, song_id, true AS heard FROM listening_logs)
    USING (user_id, song_id)
QUALIFY tier = min(tier) OVER (PARTITION BY user_id)
    AND row_number() OVER (PARTITION BY user_id ORDER BY tier, song_id) <= 3
