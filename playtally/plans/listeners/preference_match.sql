WITH stated AS (
    SELECT user_id, dimension, category,
        sum(weight) / sum(sum(weight)) OVER (PARTITION BY user_id, dimension) AS stated_share
    FROM user_preferences
    WHERE weight > 0 AND isfinite(weight)
    GROUP BY user_id, dimension, category
), plays AS (
    SELECT user_id, genre, mood FROM listening_logs JOIN songs_metadata USING (song_id)
), played AS (
    SELECT user_id, dimension, category, count(*) AS plays,
        count(*) / sum(count(*)) OVER (PARTITION BY user_id, dimension) AS played_share
    FROM plays UNPIVOT (category FOR dimension IN (genre, mood))
    GROUP BY user_id, dimension, category
)
SELECT user_id, dimension, sum(plays)::BIGINT AS labelled_plays,
    sum(least(coalesce(stated_share, 0), coalesce(played_share, 0))) AS overlap
FROM stated FULL JOIN played USING (user_id, dimension, category)
GROUP BY user_id, dimension
HAVING count(stated_share) > 0 AND count(played_share) > 0
