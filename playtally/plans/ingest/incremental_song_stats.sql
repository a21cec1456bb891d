SELECT song_id, count(*) AS play_count, count(duration_sec) AS timed_plays,
    avg(duration_sec) AS avg_duration_sec, max(received_at::DATE) AS last_delivery
FROM (SELECT * FROM listening_logs UNION ALL BY NAME SELECT * FROM incoming_plays)
GROUP BY song_id
