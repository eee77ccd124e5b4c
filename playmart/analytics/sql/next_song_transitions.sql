WITH ${with_play_sequence},
counts AS (
    SELECT artist, song, next_artist, next_song, count(*) AS transitions
    FROM steps WHERE next_ts IS NOT NULL GROUP BY ALL
)
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INT AS rank,
       next_artist, next_song, transitions, transitions / sum(transitions) OVER (PARTITION BY artist, song) AS share
FROM counts
QUALIFY rank <= 5
