WITH ${with_fact}
SELECT count(DISTINCT userid) FILTER (year BETWEEN 1960 AND 1969) AS listeners, count(DISTINCT userid) AS all_listeners,
       listeners / nullif(all_listeners, 0) AS share
FROM matched
