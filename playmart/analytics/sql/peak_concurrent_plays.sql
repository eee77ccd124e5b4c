WITH spans AS (
    SELECT ts // 1000 AS begins, begins + floor(least(length, 1e10))::BIGINT AS ends
    FROM (
        SELECT DISTINCT userid, sessionid, ts, length FROM staging_events
        WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1
    )
),
-- The number of running plays only rises when one starts, so a peak begins then or with the hour.
moments AS (SELECT begins AS moment FROM spans UNION SELECT begins // 3600 * 3600 FROM spans),
loads AS (
    SELECT moment, count(begins) AS running, count(*) FILTER (begins = moment) AS started
    FROM moments LEFT JOIN spans ON begins <= moment AND moment < ends
    GROUP BY moment
)
SELECT epoch_ms(moment // 3600 * 3600000) AS hour_start, sum(started)::BIGINT AS plays_started, max(running) AS peak,
       epoch_ms(first(moment ORDER BY running DESC, moment) * 1000) AS peak_time
FROM loads
GROUP BY hour_start
