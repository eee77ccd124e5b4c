WITH ${with_plays}
SELECT u.gender, u.level, count(DISTINCT userid) AS users, count(*) AS plays,
       count(*) FILTER (p.level = 'paid') AS paid_plays
FROM plays_once p JOIN latest_plays u USING (userid)
GROUP BY ALL
