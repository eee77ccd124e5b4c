${with_events_any_case},
${with_song_objects},
song_fields AS (SELECT list_transform(names, lambda n: lower(n)) AS names, texts FROM song_objects),
${with_typed_songs},
plays AS (SELECT *, epoch_ms(ts // 1000 * 1000) AS start_time FROM logged WHERE page = 'NextSong'),
fact AS (
    SELECT md5(sessionid || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplayid, start_time, userid, level,
           song_id AS songid, artist_id AS artistid, sessionid, location, useragent AS user_agent
    FROM plays LEFT JOIN records ON title = song AND artist_name = artist AND round(duration) = round(length)
    WHERE ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL
)
