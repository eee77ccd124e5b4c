-- The song files that are one JSON object, with their fields from last to first.
song_objects AS (
    SELECT file_path, list_reverse(json_keys(valid)) AS names, list_reverse(json_extract_string(valid, '$.*')) AS texts
    FROM (SELECT *, if(json_valid(body), body, NULL) AS valid FROM song_files)
    WHERE json_type(valid) = 'OBJECT'
)
