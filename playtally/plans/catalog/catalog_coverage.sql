WITH songs AS (
    SELECT s.song_id, genre, count(l.song_id) AS plays
    FROM songs_metadata AS s LEFT JOIN listening_logs AS l ON s.song_id = l.song_id
    GROUP BY s.song_id, genre
), running AS (
    SELECT *, sum(plays) OVER (PARTITION BY genre) AS total,
        sum(plays) OVER (PARTITION BY genre ORDER BY plays DESC, song_id) - plays AS above
    FROM songs
)
SELECT genre, count(*) AS catalog_songs, count(*) FILTER (plays = 0) AS unplayed_songs,
    sum(plays)::BIGINT AS play_count, count(*) FILTER (5 * above < 4 * total) AS head_songs,
    count(*) FILTER (plays > 0) / count(*) AS coverage
FROM running
GROUP BY genre
