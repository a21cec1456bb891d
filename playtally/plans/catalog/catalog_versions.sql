WITH changes AS (
    SELECT * FROM song_updates
    QUALIFY row_number() OVER (PARTITION BY song_id, changed_at ORDER BY update_id DESC) = 1
), timeline AS (
    SELECT *,
        lead(changed_at) OVER (PARTITION BY song_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT *, false AS removed FROM songs_metadata)
)
SELECT song_id,
    (row_number() OVER (PARTITION BY song_id ORDER BY changed_at NULLS FIRST))::INT AS version_no,
    title, artist, genre, mood, changed_at AS valid_from, valid_to
FROM timeline
WHERE NOT removed
