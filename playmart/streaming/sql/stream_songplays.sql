WITH ${with_fact}
SELECT * FROM fact WHERE start_time IS NOT NULL
