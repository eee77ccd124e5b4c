WITH ${with_events_by_paths},
${with_song_objects},
song_fields AS (SELECT * FROM song_objects),
${with_typed_songs},
runs AS (SELECT unnest(generate_series(DATE '2024-12-27', DATE '2025-01-03', INTERVAL 1 DAY))::DATE AS run_date),
fact AS (
    SELECT file_path, epoch_ms(ts)::DATE AS play_date, title
    FROM logged LEFT JOIN records ON title = song AND artist_name = artist AND round(duration) = round(length)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL
),
counted AS (
    SELECT run_date, count(play_date) AS total, count(title) AS matched,
           count(*) FILTER (play_date = run_date) AS on_time,
           list_position([total > 0, 100 * matched >= 50 * total, 100 * on_time >= 95 * total, false], false) AS failure
    FROM runs LEFT JOIN fact ON starts_with(file_path, strftime(run_date, 'log_data/%Y/%m/%Y-%m-%d-events'))
    GROUP BY run_date
)
SELECT run_date, ['has_data', 'matched', 'on_time'][number] AS check_name,
       if(number <= failure, [total, matched, on_time][number], NULL) AS observed,
       CASE WHEN number < failure THEN 'passed' WHEN number = failure THEN 'failed' ELSE 'skipped' END AS status,
       if(failure = 4, total, 0) AS published_rows
FROM (SELECT *, unnest([1, 2, 3]) AS number FROM counted)
