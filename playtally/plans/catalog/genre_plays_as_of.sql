WITH changes AS (
    SELECT * FROM song_updates
    QUALIFY row_number() OVER (PARTITION BY song_id, changed_at ORDER BY update_id DESC) = 1
), periods AS (
    SELECT *,
        lead(changed_at, 1, 'infinity') OVER (PARTITION BY song_id ORDER BY changed_at) AS ended_at
    FROM changes
), plays AS (
    SELECT played_at::DATE AS play_date, s.genre AS base_genre,
        CASE WHEN p.song_id IS NULL THEN s.genre WHEN NOT p.removed THEN p.genre END AS genre
    FROM listening_logs AS l
    LEFT JOIN songs_metadata AS s ON l.song_id = s.song_id
    LEFT JOIN periods AS p
        ON l.song_id = p.song_id AND played_at >= changed_at AND played_at < ended_at
    WHERE played_at IS NOT NULL
)
SELECT play_date, genre, count(*) AS play_count,
    count(*) FILTER (genre IS DISTINCT FROM base_genre) AS retagged_plays
FROM plays
GROUP BY play_date, genre
