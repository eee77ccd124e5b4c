WITH RECURSIVE names AS (SELECT DISTINCT artist_id, lower(trim(artist_name, ' ')) AS name FROM staging_songs),
links AS (SELECT DISTINCT a.artist_id, b.artist_id AS linked FROM names a JOIN names b USING (name) WHERE name <> ''),
reach(artist_id, reached_id) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT r.artist_id, l.linked FROM reach r JOIN links l ON l.artist_id = r.reached_id
)
SELECT artist_id, min(reached_id) AS group_id, count(DISTINCT reached_id) AS group_size FROM reach GROUP BY artist_id
