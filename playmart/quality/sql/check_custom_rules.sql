WITH results(check_name, observed, expected) AS (
    SELECT 'plays_have_user', count(*)::VARCHAR, '0' FROM staging_events WHERE page = 'NextSong' AND userid IS NULL
    UNION ALL
    SELECT 'one_user_per_session', count(sessionid)::VARCHAR, '0'
    FROM (SELECT sessionid FROM staging_events GROUP BY sessionid HAVING count(DISTINCT userid) > 1)
    UNION ALL
    SELECT 'registered_first', count(*)::VARCHAR, '0' FROM staging_events WHERE ts < registration
    UNION ALL
    SELECT 'durations_positive', coalesce(min(duration) > 0, false)::VARCHAR, 'true' FROM staging_songs
)
SELECT *, observed = expected AS passed,
       if(passed, NULL, format('Data check failed! Expected {} to equal {}!', observed, expected)) AS message
FROM results
