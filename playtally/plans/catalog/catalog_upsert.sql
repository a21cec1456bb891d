SELECT song_id, title, artist, genre, mood, changed_at
FROM (SELECT * FROM song_updates UNION ALL BY NAME SELECT *, false AS removed FROM songs_metadata)
QUALIFY NOT removed AND 1 = row_number() OVER (
    PARTITION BY song_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
