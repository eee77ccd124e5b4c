SELECT start_time::DATE AS play_date, userid, level, dayofweek(start_time)::VARCHAR AS weekday, count(*) AS plays,
       NULL::DECIMAL(18, 0) AS longest_song
FROM prior_songplays
GROUP BY ALL
UNION ALL
SELECT epoch_ms(ts)::DATE, userid, level, dayofweek(epoch_ms(ts))::VARCHAR, count(*),
       try_cast(round(max(length)) AS DECIMAL(18, 0))
FROM staging_events
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
