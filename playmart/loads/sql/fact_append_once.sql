WITH ${with_plays},
candidates AS (
    SELECT md5(sessionid || strftime(start_time, '%Y-%m-%d %H:%M:%S')), start_time, userid, level, song_id, artist_id,
           sessionid, location, useragent
    FROM plays LEFT JOIN staging_songs ON title = song AND artist_name = artist AND round(duration) = round(length)
    WHERE ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL
)
SELECT * FROM prior_songplays
UNION ALL
(SELECT * FROM candidates EXCEPT SELECT * FROM prior_songplays)
