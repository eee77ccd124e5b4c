WITH ${with_plays},
counts AS (
    SELECT location, date_trunc('week', start_time)::DATE AS week_start, artist, song,
           count(DISTINCT userid) AS listeners
    FROM plays
    WHERE ts IS NOT NULL AND userid IS NOT NULL AND location IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
),
chart AS (
    SELECT location, week_start,
           (row_number() OVER (PARTITION BY location, week_start ORDER BY listeners DESC, artist, song))::INT AS rank,
           artist, song, listeners
    FROM counts
    QUALIFY rank <= 10
)
SELECT c.*, p.rank AS previous_rank
FROM chart c
LEFT JOIN chart p
       ON p.location = c.location AND p.artist = c.artist AND p.song = c.song AND p.week_start = c.week_start - 7
