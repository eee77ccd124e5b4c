WITH levels AS (
    SELECT userid, ts, if(bool_or(level = 'paid'), 'paid', 'free') AS level
    FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY userid, ts
),
changes AS (SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts))
SELECT userid AS user_id, (row_number() OVER history)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER history) AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY userid ORDER BY ts)
