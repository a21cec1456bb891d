WITH plays AS (
    SELECT song_id, played_at::DATE AS play_date
    FROM listening_logs
    WHERE song_id IS NOT NULL AND played_at IS NOT NULL
), weeks AS (
    SELECT chart_date, song_id, count(*) AS play_count
    FROM (SELECT DISTINCT play_date AS chart_date FROM plays)
    JOIN plays ON play_date BETWEEN chart_date - 6 AND chart_date
    GROUP BY chart_date, song_id
)
SELECT chart_date,
    (row_number() OVER (PARTITION BY chart_date ORDER BY play_count DESC, song_id))::INT
        AS chart_position,
    song_id, title, artist, play_count
FROM weeks LEFT JOIN songs_metadata USING (song_id)
QUALIFY chart_position <= 10
