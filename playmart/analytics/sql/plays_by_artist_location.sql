WITH ${with_fact}
SELECT artist_location, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT artist_id) AS artists
FROM fact JOIN kept_artists USING (artist_id)
GROUP BY ALL
