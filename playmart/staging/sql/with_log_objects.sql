-- The log lines that are one JSON object, with their fields from last to first.
log_objects AS (
    SELECT file_path, line_no,
           list_reverse(json_keys(valid)) AS names, list_reverse(json_extract_string(valid, '$.*')) AS texts
    FROM (SELECT *, if(json_valid(line), line, NULL) AS valid FROM log_lines)
    WHERE json_type(valid) = 'OBJECT'
)
