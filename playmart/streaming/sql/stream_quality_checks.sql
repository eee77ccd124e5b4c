SELECT log_date, count(*) AS row_count, count(userid) AS rows_with_user,
       count(DISTINCT (sessionid, iteminsession))
           FILTER (copies > 1 AND sessionid IS NOT NULL AND iteminsession IS NOT NULL) AS repeated_keys,
       count(*) FILTER (level IS NULL OR level NOT IN ('free', 'paid')) AS bad_levels,
       rows_with_user > 0 AND repeated_keys = 0 AND bad_levels = 0 AND count(DISTINCT level) = 2 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY log_date, sessionid, iteminsession) AS copies FROM staging_events)
GROUP BY log_date
