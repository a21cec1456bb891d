WITH counts AS (
    SELECT user_id, date_trunc('week', played_at)::DATE AS week_start, genre, count(*) AS plays
    FROM listening_logs JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND genre IS NOT NULL
    GROUP BY user_id, week_start, genre
), favorites AS (
    SELECT user_id, week_start, first(genre ORDER BY plays DESC, genre) AS favorite_genre,
        sum(plays)::BIGINT AS week_plays, max(plays) / sum(plays) AS loyalty_score
    FROM counts
    GROUP BY user_id, week_start
)
SELECT *, lag(favorite_genre) OVER (PARTITION BY user_id ORDER BY week_start) AS previous_genre,
    coalesce(previous_genre != favorite_genre, false) AS changed
FROM favorites
