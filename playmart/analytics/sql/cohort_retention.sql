WITH ${with_plays},
visits AS (
    SELECT DISTINCT userid, date_trunc('week', play_date)::DATE AS seen,
           min(seen) OVER (PARTITION BY userid) AS cohort_week
    FROM plays
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
grid AS (
    SELECT *, unnest(range(((SELECT max(seen) FROM visits) - cohort_week) // 7 + 1))::INT AS weeks_later
    FROM (SELECT cohort_week, count(DISTINCT userid) AS cohort_size FROM visits GROUP BY cohort_week)
)
SELECT g.cohort_week, weeks_later, cohort_size, count(userid) AS active_users, count(userid) / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.cohort_week = g.cohort_week AND seen = g.cohort_week + 7 * weeks_later
GROUP BY g.cohort_week, weeks_later, cohort_size
