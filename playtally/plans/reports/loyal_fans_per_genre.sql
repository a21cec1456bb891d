WITH fans AS (
    SELECT genre, user_id, count(*) / sum(count(*)) OVER per_user AS loyalty_score,
        (sum(count(*)) OVER per_user)::BIGINT AS total_plays
    FROM listening_logs LEFT JOIN songs_metadata USING (song_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, genre
    WINDOW per_user AS (PARTITION BY user_id)
    QUALIFY count(*) = max(count(*)) OVER per_user
), judged AS (
    SELECT *, count(*) FILTER (loyalty_score > 0.8::DOUBLE) OVER (PARTITION BY genre) AS passing,
        row_number() OVER (PARTITION BY genre ORDER BY loyalty_score DESC, user_id) AS place
    FROM fans
    WHERE genre IS NOT NULL
)
SELECT genre, user_id, loyalty_score, total_plays, if(passing >= 5, 'threshold', 'top') AS basis
FROM judged
WHERE if(passing >= 5, loyalty_score > 0.8::DOUBLE, place <= 10)
