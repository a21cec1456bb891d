WITH counts AS (
    SELECT user_id, count(*) AS plays, count(*) FILTER (mood = 'Sad') AS sad,
        count(*) FILTER (hour(played_at) < 5) AS night
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, genre
), users AS (
    SELECT sum(plays) AS total, max(plays) AS top, sum(sad) AS sad, sum(night) AS night
    FROM counts
    GROUP BY user_id
)
SELECT measure, cutoff_pct::INT AS cutoff_pct,
    (
        SELECT count(*) FROM users
        WHERE 100 * CASE measure WHEN 'loyalty' THEN top WHEN 'sad_share' THEN sad ELSE night END
            > cutoff_pct * total
    ) AS users_above,
    (SELECT count(*) FROM users) AS total_users
FROM (VALUES ('loyalty'), ('sad_share'), ('night_ratio')) AS measures(measure),
    range(0, 100, 5) AS cutoffs(cutoff_pct)
