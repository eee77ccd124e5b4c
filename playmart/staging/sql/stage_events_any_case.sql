WITH ${with_events_any_case}
SELECT * EXCLUDE (file_path) REPLACE (
    try_cast(round(length) AS DECIMAL(18, 0)) AS length,
    try_cast(round(registration) AS DECIMAL(18, 0)) AS registration
)
FROM logged
