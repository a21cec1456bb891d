WITH plays AS (
    SELECT * FROM listening_logs LEFT JOIN songs_metadata USING (song_id) WHERE user_id IS NOT NULL
), cohort AS (
    SELECT user_id FROM plays
    GROUP BY user_id
    HAVING 10 * count(*) FILTER (mood = 'Sad') > 3 * count(*)
), tastes AS (
    SELECT user_id, genre, count(*) AS genre_plays
    FROM plays JOIN cohort USING (user_id)
    GROUP BY user_id, genre
), happy AS (
    SELECT song_id, title, artist, genre, count(DISTINCT user_id) AS listeners
    FROM plays
    WHERE mood = 'Happy'
    GROUP BY song_id, title, artist, genre
), scored AS (
    SELECT *, genre_plays * listeners AS score FROM tastes JOIN happy USING (genre)
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id))::INT AS rec_rank,
    song_id, title, artist, genre, score
FROM scored ANTI JOIN listening_logs USING (user_id, song_id)
QUALIFY rec_rank <= 3
