WITH plays AS (
    SELECT DISTINCT user_id, song_id, played_at
    FROM listening_logs
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND played_at IS NOT NULL
), neighbors AS (
    SELECT song_id AS src, lead(song_id) OVER in_order AS dst
    FROM plays
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, song_id)
    QUALIFY lead(played_at) OVER in_order <= played_at + INTERVAL 1800 SECOND
), moves AS MATERIALIZED (
    SELECT src, dst, count(*) AS times FROM neighbors WHERE src != dst GROUP BY src, dst
)
SELECT src AS song_id,
    (row_number() OVER (PARTITION BY src ORDER BY times DESC, dst))::INT AS next_rank,
    dst AS next_song_id, times AS moves, times / sum(times) OVER (PARTITION BY src) AS probability
FROM moves
QUALIFY next_rank <= 3
