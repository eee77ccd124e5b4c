WITH ${with_catalog}
SELECT song_id, title, year, duration, artist_id, artist_name FROM catalog
