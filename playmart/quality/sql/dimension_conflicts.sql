WITH cells(dimension, key_value, attribute, value) AS (
    SELECT 'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([title, artist_id, year::VARCHAR, (duration + 0.0)::VARCHAR])
    FROM staging_songs
    UNION ALL
    SELECT 'artists', artist_id, unnest(['artist_name', 'artist_location', 'artist_latitude', 'artist_longitude']),
           unnest([artist_name, artist_location, (artist_latitude + 0.0)::VARCHAR, (artist_longitude + 0.0)::VARCHAR])
    FROM staging_songs
    UNION ALL
    SELECT 'users', userid::VARCHAR, unnest(['firstname', 'lastname', 'gender', 'level']),
           unnest([firstname, lastname, gender, level])
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL
)
SELECT dimension, key_value, attribute, count(*) AS distinct_values, sum(n)::BIGINT AS source_rows,
       max(n) AS majority_rows
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
