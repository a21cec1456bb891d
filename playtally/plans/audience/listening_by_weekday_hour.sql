SELECT d::INT AS weekday, h::INT AS play_hour, count(played_at) AS play_count,
    count(DISTINCT user_id) AS listeners, avg(duration_sec) AS avg_duration_sec,
    count(played_at) / greatest((SELECT count(played_at) FROM listening_logs), 1) AS play_share
FROM (SELECT * FROM range(1, 8) AS weekdays(d), range(24) AS clock_hours(h))
LEFT JOIN listening_logs ON isodow(played_at) = d AND hour(played_at) = h
GROUP BY d, h
