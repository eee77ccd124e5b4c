WITH ${with_plays}
SELECT artist, song, if(artist IN (SELECT artist_name FROM staging_songs), 'unknown_title', 'unknown_artist') AS reason,
       count(*) AS plays, count(DISTINCT userid) AS listeners, max(start_time) AS last_played
FROM plays_once ANTI JOIN staging_songs ON title = song AND artist_name = artist
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
