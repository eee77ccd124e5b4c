WITH objects AS (
    SELECT source, count(*) OVER (PARTITION BY source) AS total,
           list_reverse(json_keys(line)) AS names, list_reverse(json_type(line, '$.*')) AS kinds
    FROM (SELECT 'log' AS source, line FROM log_lines UNION ALL SELECT 'song', body FROM song_files)
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
),
fields AS (
    SELECT source, total, field, kinds[list_position(names, field)] AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS field FROM objects)
)
SELECT source, field,
       count(*) FILTER (kind = 'VARCHAR') AS strings,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (kind = 'BOOLEAN') AS booleans,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested,
       count(*) FILTER (kind = 'NULL') AS "nulls",
       total - count(*) AS absent
FROM fields
GROUP BY source, field, total
