WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS song_plays
    FROM listening_logs JOIN songs_metadata USING (song_id)
    WHERE artist IS NOT NULL
)
SELECT artist, rank() OVER (ORDER BY count(*) DESC) AS artist_rank, count(*) AS play_count,
    count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs_played,
    coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0)::BIGINT AS listen_sec,
    first(song_id ORDER BY song_plays DESC, song_id) AS top_song_id
FROM plays
GROUP BY artist
