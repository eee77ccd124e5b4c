WITH ${with_plays},
visits AS (
    SELECT DISTINCT userid, play_date AS seen, min(play_date) OVER (PARTITION BY userid) AS first_seen
    FROM plays
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS play_date FROM visits)
SELECT play_date,
       count(DISTINCT userid) FILTER (seen = play_date) AS listeners_1d,
       count(DISTINCT userid) FILTER (seen > play_date - 7) AS listeners_7d,
       count(DISTINCT userid) AS listeners_30d,
       count(DISTINCT userid) FILTER (first_seen = play_date) AS new_listeners
FROM calendar LEFT JOIN visits ON seen BETWEEN play_date - 29 AND play_date
GROUP BY play_date
