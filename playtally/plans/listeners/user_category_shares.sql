WITH plays AS (
    SELECT user_id, genre, mood
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
)
SELECT user_id, dimension, category, count(*) AS play_count,
    (sum(count(*)) OVER profile)::BIGINT AS total_plays,
    count(*) / sum(count(*)) OVER profile AS share,
    (rank() OVER (profile ORDER BY count(*) DESC))::INT AS category_rank
FROM plays UNPIVOT INCLUDE NULLS (category FOR dimension IN (genre, mood))
GROUP BY user_id, dimension, category
WINDOW profile AS (PARTITION BY user_id, dimension)
