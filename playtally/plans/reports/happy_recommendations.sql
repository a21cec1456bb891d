WITH shares AS (
    SELECT user_id, count(*) FILTER (mood = 'Sad') / count(*) AS share
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), cohort AS (
    SELECT user_id FROM shares
    QUALIFY CASE
        WHEN max(share) OVER () > 0.3::DOUBLE THEN share > 0.3::DOUBLE
        ELSE row_number() OVER (ORDER BY share DESC, user_id) <= 3
            AND (share > 0 OR max(share) OVER () = 0)
    END
), catalog AS (
    SELECT *, CASE
        WHEN bool_or(mood = 'Happy') OVER () THEN mood = 'Happy'
        ELSE row_number() OVER (ORDER BY song_id) <= 5
    END AS in_pool
    FROM songs_metadata
), offers AS (
    SELECT user_id, song_id, CASE WHEN heard THEN 3 WHEN in_pool THEN 1 ELSE 2 END AS tier
    FROM (SELECT user_id, song_id, in_pool FROM cohort, catalog)
    LEFT JOIN (SELECT DISTINCT user_id, song_id, true AS heard FROM listening_logs)
        USING (user_id, song_id)
    QUALIFY tier = min(tier) OVER (PARTITION BY user_id)
        AND row_number() OVER (PARTITION BY user_id ORDER BY tier, song_id) <= 3
)
SELECT user_id, song_id, title, artist, genre
FROM offers JOIN songs_metadata USING (song_id)
