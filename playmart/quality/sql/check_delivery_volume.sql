WITH sizes AS (SELECT log_date, count(*) AS n FROM staging_events GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date FROM sizes)
SELECT log_date, coalesce(n, 0) AS row_count,
       median(n) OVER (ORDER BY log_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN n * 2 < usual_rows THEN 'low' WHEN n > usual_rows * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM days LEFT JOIN sizes USING (log_date)
