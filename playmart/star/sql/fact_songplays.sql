WITH ${with_fact}
SELECT * FROM fact
