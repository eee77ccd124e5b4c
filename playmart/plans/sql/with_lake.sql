${with_events_by_name},
${with_song_objects},
song_fields AS (SELECT * FROM song_objects WHERE regexp_full_match(file_path, 'song_data/([^/]+/){3}[^/]*\.json')),
${with_typed_songs},
plays AS (SELECT *, epoch_ms(ts // 1000 * 1000) AS moment FROM logged WHERE page = 'NextSong'),
catalog AS (SELECT *, min(artist_name) OVER (PARTITION BY artist_id) AS name FROM records WHERE artist_id IS NOT NULL),
fact AS (
    SELECT strftime(moment, '%Y-%m-%d %H:%M:%S') AS start_time, userid AS user_id, level, song_id, artist_id,
           sessionid AS session_id, location, useragent AS user_agent,
           year(moment)::INT AS year, month(moment)::INT AS month
    FROM plays LEFT JOIN catalog ON title = song AND name = artist AND duration = length
)
