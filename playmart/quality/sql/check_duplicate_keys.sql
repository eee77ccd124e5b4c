SELECT 'prior_songplays' AS table_name, songplayid AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM prior_songplays t GROUP BY songplayid HAVING count(songplayid) > 1
UNION ALL
SELECT 'prior_users', userid::VARCHAR, count(*), count(DISTINCT t)
FROM prior_users t GROUP BY userid HAVING count(userid) > 1
UNION ALL
SELECT 'staging_songs', song_id, count(*), count(DISTINCT t)
FROM (SELECT * EXCLUDE (load_date) FROM staging_songs) t GROUP BY song_id HAVING count(song_id) > 1
