-- The rows of upgrade_propensity without the learned score.
SELECT userid AS user_id,
       (count(DISTINCT days_after) FILTER (days_after < 0 AND page = 'NextSong' AND level = 'free'))::INT AS free_days,
       count(*) FILTER (days_after >= 0 AND page = 'ConfirmUpgrade') > 0 AS upgraded
FROM (SELECT *, epoch_ms(ts)::DATE - DATE '2025-01-01' AS days_after FROM staging_events)
WHERE userid IS NOT NULL AND days_after BETWEEN -28 AND 27
GROUP BY userid
HAVING free_days > 0
