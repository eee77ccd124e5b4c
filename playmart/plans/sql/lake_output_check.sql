WITH ${with_lake}
SELECT *, least(row_count, 20)::INT AS preview_rows
FROM (
    SELECT 'songs' AS table_name, count(*) AS row_count FROM records
    UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM records
    UNION ALL SELECT 'users', count(DISTINCT userid) FROM plays
    UNION ALL SELECT 'time', count(DISTINCT ts) FROM plays
    UNION ALL SELECT 'songplays', count(*) FROM fact
)
