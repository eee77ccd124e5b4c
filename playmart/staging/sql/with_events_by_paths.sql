${with_log_objects},
listed AS (
    SELECT list(lower((${event_field_names})[column_no]) ORDER BY column_no) AS targets,
           list(regexp_replace(json_path, '^\$\.(.*)$|^\$\[''(.*)''\]$', '\1\2') ORDER BY column_no) AS fields
    FROM log_paths
    WHERE column_no BETWEEN 1 AND 18 AND regexp_full_match(json_path, '\$\.[^.\[\]]+|\$\[''[^'']*''\]')
),
log_fields AS (
    SELECT file_path, targets AS names, list_transform(fields, lambda f: o.texts[list_position(o.names, f)]) AS texts
    FROM log_objects o, listed
),
${with_typed_events}
