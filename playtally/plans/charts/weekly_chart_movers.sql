WITH this_week AS (
    SELECT song_id, count(*) AS plays, row_number() OVER (ORDER BY count(*) DESC, song_id) AS place
    FROM listening_logs
    WHERE song_id IS NOT NULL AND played_at::DATE BETWEEN '2025-03-26' AND '2025-04-01'
    GROUP BY song_id
), last_week AS (
    SELECT song_id, count(*) AS plays, row_number() OVER (ORDER BY count(*) DESC, song_id) AS place
    FROM listening_logs
    WHERE song_id IS NOT NULL AND played_at::DATE BETWEEN '2025-03-19' AND '2025-03-25'
    GROUP BY song_id
)
SELECT song_id, t.place AS this_position, l.place AS last_position,
    coalesce(t.plays, 0) AS this_plays, coalesce(l.plays, 0) AS last_plays,
    CASE
        WHEN l.place IS NULL THEN 'new'
        WHEN t.place IS NULL THEN 'gone'
        WHEN t.place < l.place THEN 'up'
        WHEN t.place > l.place THEN 'down'
        ELSE 'same'
    END AS movement
FROM this_week AS t FULL JOIN last_week AS l USING (song_id)
WHERE t.place <= 100 OR l.place <= 100
