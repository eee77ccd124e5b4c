WITH ${with_plays},
keys AS (
    SELECT 'users' AS table_name, userid::VARCHAR AS key FROM prior_users
    UNION ALL SELECT 'songs', song_id FROM staging_songs
    UNION ALL SELECT DISTINCT 'artists', artist_id FROM staging_songs
    UNION ALL SELECT 'time', (ts // 1000)::VARCHAR FROM (SELECT DISTINCT ts FROM plays)
),
totals AS (
    SELECT table_name, coalesce(sum(n), 0)::BIGINT AS filled, count(*) FILTER (n > 1) AS repeated
    FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) t(table_name)
    LEFT JOIN (SELECT table_name, count(key) AS n FROM keys GROUP BY table_name, key) USING (table_name)
    GROUP BY table_name
),
observations AS (
    SELECT table_name, 1 AS check_no, 'has_data' AS check_name, filled AS seen FROM totals
    UNION ALL SELECT table_name, 2, 'no_duplicates', repeated FROM totals
    UNION ALL SELECT 'users', 3, 'valid_gender', count(*) + 2 - 2 * count(*) FILTER (gender IN ('M', 'F'))
              FROM (SELECT DISTINCT gender FROM prior_users)
    UNION ALL SELECT 'users', 4, 'valid_level', count(*) + 2 - 2 * count(*) FILTER (level IN ('free', 'paid'))
              FROM (SELECT DISTINCT level FROM prior_users)
),
judged AS (
    SELECT *, (seen > 0) = (check_no = 1) AS ok,
           check_no > min(if(ok, 99, check_no)) OVER (PARTITION BY table_name) AS skipped
    FROM observations
)
SELECT table_name, check_no, check_name, if(skipped, NULL, seen) AS observed,
       CASE WHEN skipped THEN 'skipped' WHEN ok THEN 'passed' ELSE 'failed' END AS status
FROM judged
