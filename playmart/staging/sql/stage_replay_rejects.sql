WITH versions AS (
    SELECT file_path, line_no, line, NULL::DATE AS sent_date FROM log_lines
    UNION ALL SELECT file_path, line_no, line, sent_date FROM log_corrections
),
first_sound AS (
    SELECT * FROM (SELECT *, if(json_valid(line), line, NULL) AS valid FROM versions)
    WHERE json_type(valid) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY sent_date NULLS FIRST, line) = 1
),
log_fields AS (
    SELECT {'path': file_path, 'line_no': line_no, 'sent_date': sent_date} AS file_path,
           list_transform(list_reverse(json_keys(valid)), lambda n: lower(n)) AS names,
           list_reverse(json_extract_string(valid, '$.*')) AS texts
    FROM first_sound
),
${with_typed_events}
SELECT l.file_path, l.line_no,
       CASE WHEN e.file_path IS NULL THEN 'quarantined' WHEN e.file_path.sent_date IS NULL THEN 'staged'
            ELSE 'replayed' END AS outcome,
       e.file_path.sent_date AS sent_date,
       e.* EXCLUDE (file_path) REPLACE (try_cast(round(length) AS DECIMAL(18, 0)) AS length,
                                        try_cast(round(registration) AS DECIMAL(18, 0)) AS registration)
FROM log_lines l LEFT JOIN logged e ON e.file_path.path = l.file_path AND e.file_path.line_no = l.line_no
