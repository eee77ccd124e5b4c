${with_log_objects},
log_fields AS (
    SELECT file_path, texts,
           list_transform(names, lambda n: if(list_contains(${event_field_names}, n), lower(n), '')) AS names
    FROM log_objects
),
${with_typed_events}
