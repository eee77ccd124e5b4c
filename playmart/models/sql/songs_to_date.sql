-- The rows of song_year_estimate without the estimate.
SELECT song_id, max(year) FILTER (year > 0) AS known_year
FROM staging_songs
GROUP BY song_id
HAVING known_year IS NULL OR min(load_date) >= DATE '2025-01-01'
