-- The rows of fact_identity_append without songplay_id, whose order is arbitrary.
WITH ${with_fact}
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent, if(min(log_date) < DATE '2025-01-01', 1, 2) AS load_no
FROM matched
WHERE ts IS NOT NULL AND userid IS NOT NULL AND level IS NOT NULL
  AND sessionid IS NOT NULL AND location IS NOT NULL AND useragent IS NOT NULL
GROUP BY ALL
