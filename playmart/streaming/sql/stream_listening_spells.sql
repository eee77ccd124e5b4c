WITH ${with_plays},
moments AS (
    SELECT userid, ts, count(*) AS n,
           coalesce(ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000, true) AS opens
    FROM plays
    WHERE userid IS NOT NULL AND log_date - play_date <= 2
    GROUP BY userid, ts
)
SELECT userid AS user_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, sum(n)::BIGINT AS plays
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM moments)
GROUP BY userid, spell
