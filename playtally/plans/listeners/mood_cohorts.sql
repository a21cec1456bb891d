WITH plays AS (
    SELECT user_id, mood
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
), everyone AS (
    SELECT *
    FROM (SELECT DISTINCT mood FROM songs_metadata WHERE mood IS NOT NULL),
        (SELECT user_id, count(*) AS total FROM plays GROUP BY user_id)
), shares AS (
    SELECT mood, user_id, coalesce(mood_plays, 0) / total AS mood_share,
        CASE WHEN mood_share > 0.3::DOUBLE THEN 1 WHEN mood_share > 0 THEN 2 ELSE 3 END AS level
    FROM everyone
    LEFT JOIN (SELECT user_id, mood, count(*) AS mood_plays FROM plays GROUP BY user_id, mood)
        USING (user_id, mood)
)
SELECT mood, user_id, mood_share, ['share', 'top', 'any'][level] AS basis
FROM shares
QUALIFY level = min(level) OVER (PARTITION BY mood)
    AND (level = 1 OR row_number() OVER (PARTITION BY mood ORDER BY mood_share DESC, user_id) <= 3)
