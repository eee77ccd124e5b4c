WITH ${with_hourly_run}
SELECT * FROM fact
