WITH ${with_fact}
SELECT f.start_time, f.user_id, f.session_id, f.level, f.song_id, c.title, c.year AS song_year, c.artist_name,
       hour(f.start_time)::INT AS hour, dayofweek(f.start_time)::INT AS weekday, u.level AS user_level
FROM fact f
LEFT JOIN catalog c ON c.song_id = f.song_id
LEFT JOIN latest_plays u ON u.userid = f.user_id
