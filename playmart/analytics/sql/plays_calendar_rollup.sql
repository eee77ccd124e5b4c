WITH ${with_plays},
dated AS (
    SELECT userid, year(start_time)::INT AS year, month(start_time)::INT AS month, day(start_time)::INT AS day,
           dayofweek(start_time)::INT AS weekday, hour(start_time)::INT AS hour
    FROM plays_once
    WHERE ts IS NOT NULL
)
SELECT CASE WHEN hour IS NOT NULL THEN 'weekday_hour' WHEN day IS NOT NULL THEN 'day'
            WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       year, month, day, weekday, hour, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM dated
GROUP BY GROUPING SETS ((), (year), (year, month), (year, month, day), (weekday, hour))
HAVING count(*) > 0
