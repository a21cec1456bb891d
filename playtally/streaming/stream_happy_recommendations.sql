WITH plays AS (
    SELECT user_id, song_id FROM listening_logs
    UNION ALL
    SELECT user_id, song_id FROM incoming_plays
), cohort AS (
    SELECT user_id
    FROM plays LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING 10 * count(*) FILTER (mood = 'Sad') > 3 * count(*)
)
SELECT user_id, song_id, title, artist, genre
FROM (SELECT * FROM cohort, songs_metadata WHERE mood = 'Happy')
ANTI JOIN plays USING (user_id, song_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY song_id) <= 3
