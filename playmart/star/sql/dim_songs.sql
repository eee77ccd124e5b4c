WITH ${with_catalog}
SELECT * FROM kept_songs
