SELECT * FROM songs_metadata
QUALIFY CASE
    WHEN bool_or(mood = 'Happy') OVER () THEN mood = 'Happy'
    ELSE row_number() OVER (ORDER BY song_id) <= 5
END
