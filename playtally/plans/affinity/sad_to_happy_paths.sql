WITH RECURSIVE plays AS (
    SELECT DISTINCT user_id, song_id, played_at
    FROM listening_logs
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND played_at IS NOT NULL
), neighbors AS (
    SELECT song_id AS src, lead(song_id) OVER in_order AS dst
    FROM plays
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, song_id)
    QUALIFY lead(played_at) OVER in_order <= played_at + INTERVAL 1800 SECOND
), moves AS MATERIALIZED (
    SELECT src, dst, count(*) AS times FROM neighbors WHERE src != dst GROUP BY src, dst
), routes(song_id, steps, happy_song_id, next_song_id) USING KEY (song_id) AS (
    SELECT song_id, 0, song_id, song_id FROM songs_metadata WHERE mood = 'Happy'
    UNION ALL
    SELECT src, min(r.steps) + 1, min(r.happy_song_id), first(dst ORDER BY r.happy_song_id, dst)
    FROM routes AS r JOIN moves ON dst = r.song_id
    WHERE times >= 2 AND src NOT IN (SELECT song_id FROM recurring.routes)
    GROUP BY src
)
SELECT song_id, steps, happy_song_id, next_song_id
FROM songs_metadata LEFT JOIN routes USING (song_id)
WHERE mood = 'Sad'
