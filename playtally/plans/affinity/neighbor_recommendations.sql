WITH heard AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY song_id) AS audience
    FROM listening_logs JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, song_id
), pairs AS (
    SELECT a.song_id AS played, b.song_id,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b ON a.user_id = b.user_id AND a.song_id != b.song_id
    GROUP BY a.song_id, b.song_id, a.audience, b.audience
    HAVING count(*) >= 5
), neighbors AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY played ORDER BY similarity DESC, song_id) <= 10
), candidates AS (
    SELECT user_id, n.song_id, count(*) AS votes
    FROM heard AS h JOIN neighbors AS n ON h.song_id = n.played
    GROUP BY user_id, n.song_id
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, song_id))::INT AS rec_rank,
    song_id, title, artist, votes
FROM candidates ANTI JOIN heard USING (user_id, song_id) JOIN songs_metadata USING (song_id)
QUALIFY rec_rank <= 10
