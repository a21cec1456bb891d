WITH history AS (
    SELECT * FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL AND played_at < '2025-03-26'
), later AS (
    SELECT DISTINCT user_id, song_id, true AS hit
    FROM listening_logs
    WHERE played_at >= '2025-03-26'
), cohort AS (
    SELECT user_id, first(genre ORDER BY genre_plays DESC, genre) AS favorite
    FROM (SELECT *, count(genre) OVER (PARTITION BY user_id, genre) AS genre_plays FROM history)
    GROUP BY user_id
    HAVING 10 * count(*) FILTER (mood = 'Sad') > 3 * count(*)
), happy AS (
    SELECT song_id, genre, (SELECT count(*) FROM history AS h WHERE h.song_id = s.song_id) AS plays
    FROM songs_metadata AS s
    WHERE mood = 'Happy'
), strategies AS (
    SELECT unnest(['lowest_id', 'most_played', 'favorite_genre']) AS strategy
), picks AS (
    SELECT strategy, user_id, song_id
    FROM (SELECT * FROM strategies, cohort, happy) ANTI JOIN history USING (user_id, song_id)
    WHERE strategy != 'favorite_genre' OR genre = favorite
    QUALIFY 3 >= row_number() OVER (
        PARTITION BY strategy, user_id ORDER BY if(strategy = 'lowest_id', 0, plays) DESC, song_id
    )
)
SELECT strategy, (SELECT count(*) FROM cohort) AS cohort_users, count(song_id) AS recommendations,
    count(hit) AS hits, count(DISTINCT user_id) FILTER (hit) AS users_with_hit,
    hits / nullif(recommendations, 0) AS hit_rate
FROM strategies LEFT JOIN picks USING (strategy) LEFT JOIN later USING (user_id, song_id)
GROUP BY strategy
