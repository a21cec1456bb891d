WITH folded AS (
    SELECT song_id,
        trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ') AS name,
        trim(regexp_replace(lower(nfc_normalize(artist)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ') AS act,
        (SELECT count(*) FROM listening_logs AS l WHERE l.song_id = s.song_id) AS play_count
    FROM songs_metadata AS s
)
SELECT song_id,
    first_value(song_id) OVER (recording ORDER BY play_count DESC, song_id) AS kept_song_id,
    play_count, count(*) OVER recording AS group_size,
    (sum(play_count) OVER recording)::BIGINT AS group_plays
FROM folded
WHERE name != '' AND act != ''
WINDOW recording AS (PARTITION BY name, act)
QUALIFY group_size > 1
