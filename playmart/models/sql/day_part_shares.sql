-- The rows of listener_segments without the learned segment.
SELECT userid AS user_id, avg((part = 0)::INT) AS night, avg((part = 1)::INT) AS morning,
       avg((part = 2)::INT) AS afternoon, avg((part = 3)::INT) AS evening
FROM (
    SELECT DISTINCT userid, ts, hour(epoch_ms(ts)) // 6 AS part FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
)
GROUP BY userid
