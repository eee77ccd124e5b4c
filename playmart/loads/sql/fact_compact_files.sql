-- A month of less than half the target size ends up as one file.
SELECT *,
       count(DISTINCT date_trunc('hour', start_time))
           OVER (PARTITION BY date_trunc('month', start_time)) AS files_before,
       1::BIGINT AS files_after
FROM prior_songplays
