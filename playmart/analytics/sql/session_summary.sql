SELECT sessionid AS session_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT userid) AS users,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS first_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS last_page
FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM staging_events WHERE sessionid IS NOT NULL AND ts IS NOT NULL)
GROUP BY sessionid
