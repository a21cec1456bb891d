SELECT genre, mood, count(*) AS song_count, list(song_id ORDER BY song_id) AS song_ids
FROM songs_metadata
WHERE genre IN (SELECT term FROM catalog_terms WHERE dimension = 'genre')
    AND mood IN (SELECT term FROM catalog_terms WHERE dimension = 'mood')
GROUP BY genre, mood
