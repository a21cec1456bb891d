SELECT date_trunc('hour', played_at) AS hour_start, genre, count(*) AS play_count,
    coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0)::BIGINT AS listen_sec
FROM incoming_plays LEFT JOIN songs_metadata USING (song_id)
WHERE played_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
GROUP BY hour_start, genre
