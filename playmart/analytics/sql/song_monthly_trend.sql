WITH ${with_fact},
months AS (
    SELECT song_id, date_trunc('month', start_time) AS first_day, count(*) AS n
    FROM fact
    WHERE song_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
)
SELECT m.song_id, year(m.first_day)::INT AS year, month(m.first_day)::INT AS month, m.n AS plays,
       coalesce(p.n, 0) AS previous_plays, m.n - previous_plays AS change, (m.n - p.n) / p.n AS growth
FROM months m LEFT JOIN months p ON p.song_id = m.song_id AND p.first_day = m.first_day - INTERVAL 1 MONTH
