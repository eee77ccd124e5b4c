WITH ${with_hourly_run}
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM logged
UNION ALL SELECT 'staging_songs', count(*) FROM records
UNION ALL SELECT 'songplays', count(*) FROM fact
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM fact
UNION ALL SELECT 'users', count(DISTINCT userid) FROM plays
UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM records
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM records
