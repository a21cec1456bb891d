WITH plays AS (
    SELECT user_id, genre, mood, CASE
        WHEN hour(played_at) <= 4 THEN 'night'
        WHEN hour(played_at) <= 11 THEN 'morning'
        WHEN hour(played_at) <= 17 THEN 'afternoon'
        WHEN hour(played_at) <= 23 THEN 'evening'
    END AS daypart
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
), counted AS (
    SELECT *, count(genre) OVER (PARTITION BY user_id, genre) AS genre_plays,
        count(mood) OVER (PARTITION BY user_id, mood) AS mood_plays,
        count(daypart) OVER (PARTITION BY user_id, daypart) AS daypart_plays
    FROM plays
), users AS (
    SELECT user_id, first(genre ORDER BY genre_plays DESC, genre) AS top_genre,
        first(mood ORDER BY mood_plays DESC, mood) AS top_mood,
        first(daypart ORDER BY daypart_plays DESC, daypart) AS top_daypart, count(*) AS total_plays
    FROM counted
    GROUP BY user_id
)
SELECT *, count(*) OVER (PARTITION BY top_genre, top_mood, top_daypart) AS segment_size
FROM users
