WITH counts AS (
    SELECT date_trunc('hour', played_at) + to_hours(later) AS window_end, song_id,
        count(*) FILTER (later <= 6) AS recent_plays, count(*) FILTER (later > 6) AS earlier_plays,
        recent_plays - earlier_plays AS gain
    FROM incoming_plays, range(1, 13) AS offsets(later)
    WHERE song_id IS NOT NULL AND played_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
    GROUP BY window_end, song_id
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, song_id))::INT
        AS chart_position,
    song_id, recent_plays, earlier_plays, gain
FROM counts
WHERE gain > 0
QUALIFY chart_position <= 10
