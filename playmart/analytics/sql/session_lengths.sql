-- The lengths whose percentiles approx_session_quantiles estimates.
SELECT date_trunc('month', epoch_ms(min(ts)))::DATE AS month_start, max(ts) - min(ts) AS length_ms
FROM staging_events
WHERE sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY sessionid
