WITH starts AS (
    SELECT userid AS id, min(ts) AS step1 FROM staging_events
    WHERE page = 'NextSong' AND level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid
),
visits AS (
    SELECT *, (SELECT min(ts) FROM staging_events WHERE userid = id AND page = 'Upgrade' AND ts > step1) AS step2
    FROM starts
),
upgrades AS (
    SELECT *, (SELECT min(ts) FROM staging_events WHERE userid = id AND page = 'ConfirmUpgrade' AND ts > step2) AS step3
    FROM visits
)
SELECT date_trunc('month', epoch_ms(step1))::DATE AS cohort_month, count(*) AS free_listeners, count(step2) AS viewed,
       count(step3) AS upgraded, avg((step3 - step1) / 3600000) AS mean_hours
FROM upgrades
GROUP BY ALL
