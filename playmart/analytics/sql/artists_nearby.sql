WITH points AS (
    SELECT artist_id, artist_latitude AS lat,
           CASE WHEN abs(lat) = 90 THEN 0 WHEN artist_longitude = -180 THEN 180 ELSE artist_longitude END AS lon
    FROM staging_songs
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS other_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
    FROM points a JOIN points b ON a.artist_id <> b.artist_id
    WHERE km <= 50
)
SELECT artist_id, count(other_id) AS neighbours, first(other_id ORDER BY km, other_id) AS nearest_artist_id,
       min(km) AS nearest_km
FROM points LEFT JOIN pairs USING (artist_id)
GROUP BY artist_id
