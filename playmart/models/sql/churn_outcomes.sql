-- The rows of churn_prediction without the learned score.
WITH ${with_plays}
SELECT userid AS user_id, (count(DISTINCT play_date) FILTER (play_date < DATE '2025-01-01'))::INT AS active_days,
       max(play_date) < DATE '2025-01-01' AS churned
FROM plays
WHERE userid IS NOT NULL AND play_date - DATE '2025-01-01' BETWEEN -28 AND 27
GROUP BY userid
HAVING active_days > 0
