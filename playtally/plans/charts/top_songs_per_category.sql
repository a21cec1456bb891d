WITH songs AS (
    SELECT song_id, title, artist, genre, mood, count(*) AS play_count,
        count(DISTINCT user_id) AS listeners
    FROM listening_logs JOIN songs_metadata USING (song_id)
    WHERE played_at::DATE BETWEEN '2025-03-26' AND '2025-04-01'
    GROUP BY song_id, title, artist, genre, mood
)
SELECT dimension, category,
    (row_number() OVER (PARTITION BY dimension, category ORDER BY play_count DESC, song_id))::INT
        AS chart_position,
    song_id, title, artist, play_count, listeners
FROM songs UNPIVOT (category FOR dimension IN (genre, mood))
QUALIFY chart_position <= 10
