-- Typed song records from song_fields, whose names are those of the columns.
records AS (
    SELECT texts[list_position(names, 'song_id')] AS song_id,
           texts[list_position(names, 'title')] AS title,
           numbers[list_position(names, 'duration')] AS duration,
           try_cast(integers[list_position(names, 'year')] AS INT) AS year,
           try_cast(integers[list_position(names, 'num_songs')] AS INT) AS num_songs,
           texts[list_position(names, 'artist_id')] AS artist_id,
           numbers[list_position(names, 'artist_latitude')] AS artist_latitude,
           numbers[list_position(names, 'artist_longitude')] AS artist_longitude,
           texts[list_position(names, 'artist_location')] AS artist_location,
           texts[list_position(names, 'artist_name')] AS artist_name
    FROM (SELECT *, ${number_lists} FROM song_fields)
)
