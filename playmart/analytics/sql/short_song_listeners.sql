WITH ${with_fact}
SELECT count(DISTINCT userid) AS listeners, count(DISTINCT song_id) AS songs
FROM matched
WHERE duration < 120 AND userid IS NOT NULL
