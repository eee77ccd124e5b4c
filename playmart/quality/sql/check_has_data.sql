WITH counts AS (
    SELECT 'staging_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM staging_events
    UNION ALL BY NAME
    SELECT 'staging_songs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM staging_songs
    UNION ALL BY NAME
    SELECT 'prior_songplays' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM prior_songplays
    UNION ALL BY NAME
    SELECT 'prior_users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM prior_users
)
SELECT table_name, column_name, row_count, filled_rows, filled_rows > 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows)
