WITH ${with_song_objects},
song_fields AS (SELECT * FROM song_objects),
${with_typed_songs}
SELECT * FROM records
WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
  AND num_songs IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL
