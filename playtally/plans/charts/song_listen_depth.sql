SELECT song_id, count(*) AS timed_plays,
    list(duration_sec ORDER BY duration_sec)[(count(*) + 1) // 2] AS median_duration_sec,
    list(duration_sec ORDER BY duration_sec)[(count(*) + 9) // 10] AS p10_duration_sec,
    count(*) FILTER (duration_sec < 120) AS short_plays,
    short_plays / timed_plays AS short_play_rate
FROM listening_logs
WHERE song_id IS NOT NULL AND duration_sec >= 0
GROUP BY song_id
