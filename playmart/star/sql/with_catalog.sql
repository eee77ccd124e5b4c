kept_songs AS (
    SELECT song_id, title, artist_id, year, duration
    FROM staging_songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS LAST, title, artist_id, duration) = 1
),
kept_artists AS (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM staging_songs
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY artist_name, artist_location NULLS LAST, artist_latitude NULLS LAST, artist_longitude NULLS LAST
    ) = 1
),
catalog AS (SELECT * FROM kept_songs JOIN kept_artists USING (artist_id))
