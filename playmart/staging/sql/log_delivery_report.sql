WITH first_deliveries AS (SELECT * EXCLUDE (log_date), min(log_date) AS first_date FROM staging_events GROUP BY ALL),
arrivals AS (
    SELECT first_date AS log_date, count(*) AS events, count(*) FILTER (delay > 0) AS late, max(delay) AS longest
    FROM (SELECT first_date, first_date - epoch_ms(ts)::DATE AS delay FROM first_deliveries)
    GROUP BY first_date
)
SELECT log_date, delivered_rows, coalesce(events, 0) AS new_events, delivered_rows - new_events AS repeated_rows,
       coalesce(late, 0) AS late_events, greatest(longest, 0)::INT AS max_delay_days
FROM (SELECT log_date, count(*) AS delivered_rows FROM staging_events GROUP BY log_date)
LEFT JOIN arrivals USING (log_date)
