SELECT artist, song, count(*) AS plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
FROM staging_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
QUALIFY plays * 500 >= total_plays
