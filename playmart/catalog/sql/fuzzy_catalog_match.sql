WITH missed AS (
    SELECT DISTINCT artist, song
    FROM staging_events ANTI JOIN staging_songs ON title = song AND artist_name = artist
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
),
pairs AS MATERIALIZED (
    SELECT artist, song, song_id,
           regexp_extract_all(lower(trim(song, ' ')), '(?s).') AS probe,
           regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS target,
           list_sort(list_distinct(probe || target)) AS alphabet
    FROM missed JOIN staging_songs ON lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))
    WHERE abs(len(probe) - len(target)) <= 2
),
-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
measured AS (
    SELECT artist, song, song_id,
           levenshtein(
               coalesce(array_to_string(list_transform(probe, lambda c: chr(list_position(alphabet, c))), ''), ''),
               coalesce(array_to_string(list_transform(target, lambda c: chr(list_position(alphabet, c))), ''), '')
           )::INT AS edits
    FROM pairs
)
SELECT artist, song, min(song_id) AS song_id, edits, count(DISTINCT song_id) AS candidates
FROM measured
WHERE edits <= 2
GROUP BY artist, song, edits
QUALIFY edits = min(edits) OVER (PARTITION BY artist, song)
