WITH counts AS (
    SELECT user_id, genre, count(*) AS plays,
        (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS total_plays
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, genre
), scores AS (
    SELECT user_id, genre AS favorite_genre, plays / total_plays AS loyalty_score,
        plays AS plays_in_genre, total_plays
    FROM counts
    QUALIFY plays = max(plays) OVER (PARTITION BY user_id)
), middle AS (
    SELECT loyalty_score FROM scores
    QUALIFY row_number() OVER (ORDER BY loyalty_score) = (count(*) OVER () + 1) // 2
), cut AS (
    SELECT (SELECT * FROM middle) AS median_loyalty,
        greatest(0.33::DOUBLE, (SELECT * FROM middle) * 1.1::DOUBLE) AS threshold
)
SELECT (SELECT count(*) FROM scores) AS score_rows, median_loyalty, threshold,
    (SELECT count(*) FROM scores WHERE loyalty_score >= threshold) AS passing_rows
FROM cut
