WITH ${with_events_by_paths}
SELECT * EXCLUDE (file_path) FROM logged
