steps AS (
    SELECT *, lead(ts) OVER played AS next_ts, lead(artist) OVER played AS next_artist,
           lead(song) OVER played AS next_song
    FROM (
        SELECT DISTINCT sessionid, ts, artist, song FROM staging_events
        WHERE page = 'NextSong' AND sessionid IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    )
    WINDOW played AS (PARTITION BY sessionid ORDER BY ts, artist, song)
)
