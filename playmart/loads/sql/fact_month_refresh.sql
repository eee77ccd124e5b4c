WITH ${with_plays},
songs AS (SELECT song_id, title, duration, min(artist_name) OVER (PARTITION BY artist_id) AS name FROM staging_songs)
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*) AS fact_rows,
       count(song_id) AS matched_rows, count(*) FILTER (log_date >= DATE '2025-01-01') AS added_rows
FROM plays LEFT JOIN songs ON title = song AND name = artist AND duration = length
WHERE ts IS NOT NULL
GROUP BY ALL
