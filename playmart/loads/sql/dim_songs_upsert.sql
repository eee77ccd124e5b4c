SELECT song_id, title, artist_id, year, duration,
       min(load_date) OVER (PARTITION BY song_id) AS first_loaded, load_date AS last_loaded
FROM staging_songs
QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY load_date DESC, year DESC NULLS LAST, title DESC, artist_id DESC, duration DESC
) = 1
