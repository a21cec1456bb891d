SELECT user_id, genre, count(*) AS play_count, count(*) FILTER (mood = 'Sad') AS sad_plays,
    count(*) FILTER (hour(played_at) < 5) AS night_plays
FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
GROUP BY user_id, genre
