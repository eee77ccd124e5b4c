WITH found AS (
    SELECT table_name, unnest(['gender', 'level']) AS column_name, unnest([gender, level]) AS value
    FROM (
        SELECT 'prior_users' AS table_name, gender, level FROM prior_users
        UNION ALL SELECT 'staging_events', gender, level FROM staging_events
    )
),
allowed AS (
    SELECT unnest(['prior_users', 'staging_events']) AS table_name, *
    FROM (VALUES ('gender', 'M'), ('gender', 'F'), ('level', 'free'), ('level', 'paid')) t(column_name, value)
),
counted AS (
    SELECT table_name, column_name, value, count(*) FILTER (NOT listed) AS row_count, bool_or(listed) AS is_allowed
    FROM (SELECT *, false AS listed FROM found UNION ALL SELECT *, true FROM allowed)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_allowed),
       CASE WHEN NOT is_allowed THEN 'unexpected' WHEN row_count = 0 THEN 'missing' ELSE 'expected' END AS status,
       bool_and(is_allowed AND row_count > 0) OVER (PARTITION BY table_name, column_name) AS check_passed
FROM counted
