WITH ${with_play_sequence}
SELECT artist, song, count(*) AS plays, count(next_ts) AS followed, count(*) FILTER (next_ts - ts < 30000) AS skips,
       skips / nullif(followed, 0) AS skip_rate
FROM steps
GROUP BY artist, song
