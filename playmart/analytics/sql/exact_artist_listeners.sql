-- The true counts that approx_artist_listeners estimates.
SELECT artist, period, count(DISTINCT userid) AS listeners
FROM (
    SELECT artist, userid, unnest([strftime(epoch_ms(ts), '%Y-%m'), 'all']) AS period
    FROM staging_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
