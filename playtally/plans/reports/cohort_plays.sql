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
)
SELECT * FROM listening_logs WHERE user_id IN (SELECT user_id FROM cohort)
