SELECT * FROM prior_songplays WHERE start_time >= TIMESTAMP '2024-08-26' AND start_time < TIMESTAMP '2024-09-09'
