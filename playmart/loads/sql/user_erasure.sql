WITH lines AS (
    SELECT try_cast(regexp_extract_all(line, '(?i)"userid" *: *"?([0-9]+)', 1)[-1] AS BIGINT) AS userid,
           json_type(if(json_valid(line), line, NULL)) AS kind
    FROM (SELECT line FROM log_lines UNION ALL SELECT line FROM log_corrections)
),
held AS (
    SELECT 'staging_events' AS table_name, userid FROM staging_events
    UNION ALL SELECT 'songplays', userid FROM prior_songplays
    UNION ALL SELECT 'users', userid FROM prior_users
    UNION ALL SELECT 'refused_plays', userid FROM staging_events
              WHERE page = 'NextSong' AND (ts IS NULL OR userid IS NULL OR sessionid IS NULL)
    UNION ALL SELECT 'raw_lines', userid FROM lines
    UNION ALL SELECT 'rejected_lines', userid FROM lines WHERE kind IS DISTINCT FROM 'OBJECT'
),
counted AS (
    SELECT table_name, if(userid IN (SELECT userid FROM erasure_requests), userid, NULL) AS userid, 1 AS one FROM held
    UNION ALL
    SELECT unnest(['staging_events', 'songplays', 'users', 'refused_plays', 'raw_lines', 'rejected_lines']),
           userid, NULL
    FROM (SELECT userid FROM erasure_requests UNION SELECT NULL)
)
SELECT table_name, userid, count(one) AS rows_before, if(userid IS NULL, count(one), 0) AS rows_after
FROM counted
GROUP BY table_name, userid
