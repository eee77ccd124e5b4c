WITH ${with_log_objects},
fields AS (
    SELECT file_path, line_no, field, texts[list_position(names, field)] AS text,
           integers[list_position(names, field)] AS whole, numbers[list_position(names, field)] AS number
    FROM (SELECT *, ${number_lists}, unnest(${event_field_names}) AS field FROM log_objects)
),
judged AS (
    SELECT file_path, line_no, field,
           CASE WHEN field IN ('itemInSession', 'status') THEN if(try_cast(whole AS INT) IS NULL, 'bad_number', NULL)
                WHEN field IN ('sessionId', 'ts', 'userId') THEN if(whole IS NULL, 'bad_number', NULL)
                WHEN field IN ('length', 'registration') THEN if(number IS NULL, 'bad_number', NULL)
                WHEN strlen(text) > 256 THEN 'too_long' END AS reason
    FROM fields
    WHERE text <> ''
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, line_no, '*', 'not_an_object' FROM log_lines ANTI JOIN log_objects USING (file_path, line_no)
