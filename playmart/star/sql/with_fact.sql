${with_plays},
${with_catalog},
matched AS (SELECT * FROM plays LEFT JOIN catalog ON title = song AND artist_name = artist),
fact AS (
    SELECT DISTINCT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
           useragent AS user_agent
    FROM matched
)
