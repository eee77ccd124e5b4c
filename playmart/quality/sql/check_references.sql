SELECT column_name, key_value, count(*) AS fact_rows, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM (
    SELECT 'userid' AS column_name, userid::VARCHAR AS key_value, start_time
    FROM prior_songplays ANTI JOIN prior_users USING (userid)
    UNION ALL
    SELECT 'songid', songid, start_time FROM prior_songplays ANTI JOIN staging_songs ON songid = song_id
    UNION ALL
    SELECT 'artistid', artistid, start_time FROM prior_songplays ANTI JOIN staging_songs ON artistid = artist_id
)
WHERE key_value IS NOT NULL
GROUP BY ALL
