-- The rows of lake_job without songplays_id, whose values are arbitrary.
WITH ${with_lake}
SELECT * FROM fact
