SELECT user_id, genre AS favorite_genre, count(*) AS play_count,
    (sum(count(*)) OVER per_user)::BIGINT AS total_plays,
    count(*) / sum(count(*)) OVER per_user AS loyalty_score
FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, genre
WINDOW per_user AS (PARTITION BY user_id)
QUALIFY count(*) = max(count(*)) OVER per_user
