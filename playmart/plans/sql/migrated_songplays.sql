SELECT strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, userid AS user_id, level, songid AS song_id,
       artistid AS artist_id, sessionid AS session_id, location, user_agent,
       year(start_time)::INT AS year, month(start_time)::INT AS month
FROM prior_songplays
