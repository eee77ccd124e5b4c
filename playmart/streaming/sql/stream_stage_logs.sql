WITH ${with_events_any_case}
SELECT f.file_path, count(e.file_path) AS staged, total - count(e.file_path) AS rejected,
       count(*) FILTER (page = 'NextSong') AS plays, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT file_path, count(*) AS total FROM log_lines GROUP BY file_path) f
LEFT JOIN logged e ON e.file_path = f.file_path
GROUP BY f.file_path, total
