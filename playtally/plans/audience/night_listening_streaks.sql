WITH nights AS (
    SELECT DISTINCT user_id, played_at::DATE AS night
    FROM listening_logs
    WHERE user_id IS NOT NULL AND hour(played_at) < 5
), marked AS (
    SELECT *, night - lag(night) OVER (PARTITION BY user_id ORDER BY night) AS gap FROM nights
), runs AS (
    SELECT user_id, night AS ended,
        max(night) FILTER (gap IS DISTINCT FROM 1) OVER (PARTITION BY user_id ORDER BY night)
            AS began
    FROM marked
)
SELECT user_id, count(*) AS nights, count(DISTINCT began) AS streaks,
    max(ended - began + 1) AS longest_streak,
    first(began ORDER BY ended - began DESC, began) AS streak_start,
    first(ended ORDER BY ended - began DESC, began) AS streak_end
FROM runs
GROUP BY user_id
