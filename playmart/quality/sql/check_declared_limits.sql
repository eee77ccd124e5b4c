WITH rules AS (
    SELECT unnest(range(1, 17)) AS rule_no,
           unnest(['ts', 'userid', 'level', 'sessionid', 'location', 'useragent', 'firstname', 'lastname', 'gender',
                   'artist', 'song', 'firstname', 'lastname', 'location', 'useragent', 'gender']) AS column_name
),
tested AS (
    SELECT [ts IS NULL, userid IS NULL, level IS NULL, sessionid IS NULL, location IS NULL, useragent IS NULL,
            firstname IS NULL, lastname IS NULL, gender IS NULL,
            strlen(artist) > 256, strlen(song) > 256, strlen(firstname) > 256, strlen(lastname) > 256,
            strlen(location) > 256, strlen(useragent) > 256, strlen(gender) > 1] AS flags
    FROM staging_events
    WHERE page = 'NextSong'
),
breaches AS (
    SELECT unnest(broken) AS rule_no, len(broken) AS together
    FROM (SELECT list_filter(range(1, 17), lambda n: flags[n]) AS broken FROM tested)
)
SELECT CASE WHEN rule_no <= 9 THEN 'not_null' WHEN rule_no <= 15 THEN 'max_256_bytes' ELSE 'max_1_byte' END AS rule,
       column_name, count(together) AS violations, count(*) FILTER (together = 1) AS sole_violations,
       violations = 0 AS passed
FROM rules LEFT JOIN breaches USING (rule_no)
GROUP BY rule_no, column_name
