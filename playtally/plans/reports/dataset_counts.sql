SELECT
    (SELECT count(*) FROM songs_metadata WHERE mood = 'Happy') AS happy_songs,
    (SELECT count(*) FROM songs_metadata WHERE mood = 'Sad') AS sad_songs,
    (SELECT count(*) FROM (SELECT DISTINCT user_id FROM listening_logs)) AS distinct_users,
    (
        SELECT count(user_id) FROM (
            SELECT user_id
            FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
            GROUP BY user_id
            HAVING 10 * count(*) FILTER (mood = 'Sad') > 3 * count(*)
        )
    ) AS sad_listeners,
    (SELECT count(*) FROM listening_logs WHERE played_at >= '2025-03-26') AS recent_plays
