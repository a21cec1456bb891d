WITH plays AS (
    SELECT genre, mood,
        10 * count(*) FILTER (hour(played_at) < 5) OVER per_user > 3 * count(*) OVER per_user AS owl
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    WINDOW per_user AS (PARTITION BY user_id)
), shares AS (
    SELECT dimension, category, count(*) FILTER (owl) AS owl_plays,
        count(*) FILTER (NOT owl) AS other_plays,
        owl_plays / nullif((SELECT count(*) FROM plays WHERE owl), 0) AS owl_share,
        other_plays / nullif((SELECT count(*) FROM plays WHERE NOT owl), 0) AS other_share
    FROM plays UNPIVOT INCLUDE NULLS (category FOR dimension IN (genre, mood))
    GROUP BY dimension, category
)
SELECT *, owl_share / nullif(other_share, 0) AS lift FROM shares
