${with_log_objects},
log_fields AS (SELECT file_path, list_transform(names, lambda n: lower(n)) AS names, texts FROM log_objects),
${with_typed_events}
