WITH ${with_plays},
periods AS (${user_level_history})
SELECT h.*, count(p.ts) AS plays, count(DISTINCT p.play_date) AS active_days
FROM periods h
LEFT JOIN plays_once p
    ON p.userid = h.user_id AND epoch_ms(p.ts) >= h.valid_from AND epoch_ms(p.ts) < coalesce(h.valid_to, 'infinity')
GROUP BY ALL
