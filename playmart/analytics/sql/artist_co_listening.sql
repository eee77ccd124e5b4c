WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (
        SELECT DISTINCT sessionid, artist FROM staging_events
        WHERE page = 'NextSong' AND sessionid IS NOT NULL AND artist IS NOT NULL
    )
),
pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b ON a.sessionid = b.sessionid AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist))::INT AS rank,
       other_artist, shared_sessions, similarity
FROM pairs
QUALIFY rank <= 10
