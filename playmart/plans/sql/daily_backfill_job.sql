WITH ${with_events_any_case},
runs AS (SELECT unnest(generate_series(DATE '2024-12-27', DATE '2025-01-03', INTERVAL 1 DAY))::DATE AS run_date)
SELECT run_date, epoch_ms(ts)::DATE AS event_date, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT userid) FILTER (page = 'NextSong') AS listeners
FROM logged JOIN runs ON starts_with(file_path, strftime(run_date, 'log_data/%Y/%m/%Y-%m-%d-events'))
GROUP BY ALL
