WITH dates AS (
    SELECT played_at::DATE AS played, count(*) AS plays,
        played - lag(played) OVER (ORDER BY played) > 366 AS opens
    FROM listening_logs
    WHERE played_at IS NOT NULL
    GROUP BY played
), span AS (
    SELECT min(played) AS first_date, max(played) AS last_date
    FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY played) AS stretch FROM dates)
    GROUP BY stretch
    ORDER BY sum(plays) DESC, stretch DESC
    LIMIT 1
), plays AS (
    SELECT user_id, song_id, genre, last_date, played_at::DATE AS played,
        min(played_at::DATE) OVER (PARTITION BY user_id, song_id) AS first_played
    FROM listening_logs JOIN songs_metadata USING (song_id), span
    WHERE user_id IS NOT NULL AND genre IS NOT NULL
        AND played_at::DATE BETWEEN first_date AND last_date
), pairs AS (
    SELECT genre, min(played - first_played) FILTER (played > first_played) AS replayed_after,
        last_date - first_played AS watched
    FROM plays
    GROUP BY user_id, song_id, genre, first_played, last_date
), waits AS (
    SELECT genre, later::INT AS days_later, count(*) AS at_risk,
        count(*) FILTER (replayed_after = later) AS replays
    FROM pairs JOIN (SELECT DISTINCT replayed_after AS later FROM pairs)
        ON later <= coalesce(replayed_after, watched)
    GROUP BY genre, later
)
SELECT *,
    1 - product(1 - replays / at_risk) OVER (PARTITION BY genre ORDER BY days_later)
        AS replayed_share
FROM waits
WHERE replays > 0
