WITH RECURSIVE plays AS (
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
), links AS MATERIALIZED (
    SELECT src, dst, times / sum(times) OVER (PARTITION BY src) AS part FROM moves
), songs AS MATERIALIZED (
    SELECT song_id, count(*) OVER () AS n, song_id NOT IN (SELECT src FROM moves) AS dead_end
    FROM (SELECT src AS song_id FROM moves UNION SELECT dst FROM moves)
), scores AS (
    SELECT 0 AS pass, song_id, n, dead_end, 1 / n AS score FROM songs
    UNION ALL
    SELECT pass + 1, song_id, n, dead_end,
        0.15::DOUBLE / n
            + 0.85::DOUBLE * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT dst AS song_id, sum(score * part) AS received
        FROM scores JOIN links ON scores.song_id = src
        GROUP BY dst
    ) USING (song_id)
    WHERE pass < 20
)
SELECT song_id, score,
    (SELECT coalesce(sum(times), 0)::BIGINT FROM moves WHERE dst = song_id) AS moves_in
FROM scores
WHERE pass = 20
