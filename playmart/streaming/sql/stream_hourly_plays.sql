WITH ${with_plays}
SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) FILTER (NOT late) AS plays,
       count(DISTINCT userid) FILTER (NOT late) AS listeners, count(*) FILTER (late) AS late_plays
FROM (SELECT *, log_date - play_date > 2 AS late FROM plays WHERE ts IS NOT NULL)
GROUP BY ALL
