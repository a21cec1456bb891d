WITH songs AS (
    SELECT genre, mood, count(l.song_id) AS plays
    FROM songs_metadata AS s LEFT JOIN listening_logs AS l ON s.song_id = l.song_id
    GROUP BY s.song_id, genre, mood
), labels AS (
    SELECT dimension, label, count(*) AS song_count, sum(plays)::BIGINT AS play_count
    FROM (
        SELECT 'genre' AS dimension, genre AS label, plays FROM songs
        UNION ALL
        SELECT 'mood', mood, plays FROM songs
    )
    GROUP BY dimension, label
), letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS smalls
), matched AS (
    SELECT l.*, (
        SELECT list(term) FROM catalog_terms AS t, letters
        WHERE t.dimension = l.dimension
            AND translate(trim(term, ' '), capitals, smalls)
                = translate(trim(l.label, ' '), capitals, smalls)
    ) AS terms
    FROM labels AS l
)
SELECT dimension, label,
    CASE
        WHEN list_contains(terms, label) THEN 'valid'
        WHEN coalesce(trim(label, ' '), '') = '' THEN 'missing'
        WHEN terms IS NOT NULL THEN 'variant'
        ELSE 'unknown'
    END AS status,
    CASE status WHEN 'valid' THEN label WHEN 'variant' THEN list_min(terms) END AS term,
    song_count, play_count
FROM matched
