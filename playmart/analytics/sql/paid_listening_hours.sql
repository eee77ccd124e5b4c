WITH ${with_plays}
SELECT h::INT AS hour, count(DISTINCT userid) AS listeners,
       (rank() OVER (ORDER BY count(DISTINCT userid) DESC))::INT AS rank
FROM range(24) t(h) LEFT JOIN (SELECT * FROM plays WHERE level = 'paid') ON hour(start_time) = h
GROUP BY h
