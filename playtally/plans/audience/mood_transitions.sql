WITH plays AS (
    SELECT DISTINCT user_id, song_id, played_at
    FROM listening_logs
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND played_at IS NOT NULL
), steps AS (
    SELECT mood AS from_mood, lead(mood) OVER in_order AS to_mood
    FROM plays LEFT JOIN songs_metadata USING (song_id)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at, song_id)
    QUALIFY lead(played_at) OVER in_order <= played_at + INTERVAL 1800 SECOND
)
SELECT from_mood, to_mood, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_mood) AS probability
FROM steps
GROUP BY from_mood, to_mood
