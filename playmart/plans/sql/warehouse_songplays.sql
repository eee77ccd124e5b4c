-- The rows of warehouse_job without songplay_id, whose order is arbitrary.
WITH ${with_events_by_paths},
${with_song_objects},
song_fields AS (SELECT * FROM song_objects),
${with_typed_songs},
catalog AS (
    SELECT *, min(artist_name) OVER (PARTITION BY artist_id) AS name
    FROM records
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL AND year IS NOT NULL
      AND num_songs IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC, title, artist_id) = 1
)
SELECT DISTINCT epoch_ms(ts // 1000 * 1000) AS start_time, userid AS user_id, level, song_id, artist_id,
       sessionid AS session_id, location, useragent AS user_agent
FROM logged LEFT JOIN catalog ON title = song AND name = artist
WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL AND level IS NOT NULL
  AND sessionid IS NOT NULL AND location IS NOT NULL AND useragent IS NOT NULL
