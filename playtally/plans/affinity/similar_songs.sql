WITH heard AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY song_id) AS audience
    FROM listening_logs
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL
    GROUP BY user_id, song_id
), pairs AS (
    SELECT a.song_id, b.song_id AS similar_song_id, count(*) AS shared_listeners,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b ON a.user_id = b.user_id AND a.song_id != b.song_id
    GROUP BY a.song_id, b.song_id, a.audience, b.audience
    HAVING count(*) >= 5
)
SELECT song_id,
    (row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, similar_song_id))::INT
        AS neighbor_rank,
    similar_song_id, shared_listeners, similarity
FROM pairs
QUALIFY neighbor_rank <= 10
