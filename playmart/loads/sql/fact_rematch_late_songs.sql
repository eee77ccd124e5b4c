WITH ${with_plays},
first_records AS (
    SELECT * FROM staging_songs
    QUALIFY row_number() OVER (PARTITION BY title, artist_name ORDER BY load_date, song_id, artist_id) = 1
)
SELECT start_time, userid AS user_id, sessionid AS session_id, log_date, song_id, artist_id,
       (load_date - log_date)::INT AS days_waited
FROM plays JOIN first_records ON title = song AND artist_name = artist
WHERE load_date > log_date
