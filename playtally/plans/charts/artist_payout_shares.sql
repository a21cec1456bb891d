WITH plays AS (
    SELECT user_id, artist, 1 / count(*) OVER (PARTITION BY user_id) AS part
    FROM (SELECT DISTINCT * FROM listening_logs) JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL AND artist IS NOT NULL AND duration_sec >= 30
)
SELECT artist, count(*) AS payable_plays, count(DISTINCT user_id) AS listeners,
    count(*) / (SELECT count(*) FROM plays) AS pooled_share,
    sum(part) / (SELECT count(DISTINCT user_id) FROM plays) AS listener_share
FROM plays
GROUP BY artist
