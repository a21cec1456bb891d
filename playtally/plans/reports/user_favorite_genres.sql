SELECT user_id, genre AS favorite_genre, count(*) AS play_count
FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
GROUP BY user_id, genre
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY user_id)
