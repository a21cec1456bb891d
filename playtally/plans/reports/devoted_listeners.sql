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
), passing AS (
    SELECT * FROM scores WHERE loyalty_score >= 0.8::DOUBLE
), best AS (
    SELECT * FROM scores ORDER BY loyalty_score DESC, user_id, favorite_genre NULLS LAST LIMIT 10
)
SELECT * FROM passing WHERE (SELECT count(*) FROM passing) >= 5
UNION ALL
SELECT * FROM best WHERE (SELECT count(*) FROM passing) < 5
