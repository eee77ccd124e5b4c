WITH RECURSIVE ${with_play_sequence},
nodes AS (SELECT artist, count(*) OVER () AS n FROM (SELECT DISTINCT artist FROM steps)),
edges AS (
    SELECT artist, next_artist, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM steps
    WHERE artist <> next_artist
    GROUP BY artist, next_artist
),
scores(iteration, artist, score) AS (
    SELECT 0, artist, 1 / n FROM nodes
    UNION ALL
    -- Whatever doesn't arrive along an edge was held by dead ends.
    SELECT iteration + 1, s.artist,
           0.15 / n + 0.85 * (coalesce(received, 0) + (1 - coalesce(sum(received) OVER (), 0)) / n)
    FROM scores s
    JOIN nodes USING (artist)
    LEFT JOIN (SELECT next_artist, sum(score * share) AS received FROM scores JOIN edges USING (artist) GROUP BY ALL) r
           ON r.next_artist = s.artist
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20
