WITH plays AS (
    SELECT received_at::DATE AS delivery_date, genre, mood,
        CASE
            WHEN hour(played_at) <= 4 THEN 'night'
            WHEN hour(played_at) <= 11 THEN 'morning'
            WHEN hour(played_at) <= 17 THEN 'afternoon'
            WHEN hour(played_at) <= 23 THEN 'evening'
        END AS daypart,
        CASE WHEN duration_sec < 120 THEN 'short' WHEN duration_sec >= 120 THEN 'whole' END
            AS length
    FROM (SELECT * FROM incoming_plays UNION ALL BY NAME SELECT * FROM listening_logs)
    LEFT JOIN songs_metadata USING (song_id)
), shares AS (
    SELECT delivery_date, dimension, category,
        count(*) / sum(count(*)) OVER (PARTITION BY delivery_date, dimension) AS share
    FROM plays UNPIVOT INCLUDE NULLS (category FOR dimension IN (genre, mood, daypart, length))
    GROUP BY delivery_date, dimension, category
), changes AS (
    SELECT d.delivery_date, dimension, category,
        sum(if(s.delivery_date IS NULL, -share, share)) AS change
    FROM (SELECT DISTINCT received_at::DATE AS delivery_date FROM incoming_plays) AS d
    JOIN shares AS s ON s.delivery_date IS NULL OR s.delivery_date = d.delivery_date
    GROUP BY d.delivery_date, dimension, category
)
SELECT delivery_date, dimension, sum(abs(change)) / 2 AS distance,
    first(category ORDER BY change DESC, category NULLS FIRST) AS grown_category,
    max(change) AS growth
FROM changes
GROUP BY delivery_date, dimension
