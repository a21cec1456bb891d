WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', played_at)::DATE AS week
    FROM listening_logs
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM visits
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
    count(*) AS active_users, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
