SELECT DISTINCT log_date, ts, userid AS user_id, sessionid AS session_id, artist, song, song_id
FROM staging_events LEFT JOIN staging_songs ON title = song AND artist_name = artist AND load_date <= log_date + 7
WHERE page = 'NextSong'
