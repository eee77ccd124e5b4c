WITH ${with_fact},
records AS (SELECT *, min(artist_name) OVER (PARTITION BY artist_id) AS name FROM staging_songs),
sides AS (
    SELECT *, false AS in_lake FROM fact WHERE COLUMNS(* EXCLUDE (song_id, artist_id)) IS NOT NULL
    UNION ALL
    SELECT start_time, userid, level, song_id, artist_id, sessionid, location, useragent, true
    FROM plays LEFT JOIN records ON title = song AND name = artist AND duration = length
),
counted AS (
    SELECT * EXCLUDE (in_lake), count(*) FILTER (NOT in_lake) AS warehouse_rows, count(*) FILTER (in_lake) AS lake_rows
    FROM sides
    GROUP BY ALL
)
SELECT *, CASE WHEN warehouse_rows = 0 THEN 'lake_only' WHEN lake_rows = 0 THEN 'warehouse_only'
               ELSE 'repeats' END AS difference
FROM counted
WHERE warehouse_rows != lake_rows
