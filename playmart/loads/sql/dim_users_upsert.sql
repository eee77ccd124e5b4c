WITH ${with_plays},
stored AS (
    SELECT * FROM prior_users
    QUALIFY row_number() OVER (
        PARTITION BY userid
        ORDER BY level DESC NULLS LAST, gender DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST
    ) = 1
)
SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN latest_plays USING (userid)
UNION ALL
SELECT p.userid, p.firstname, p.lastname, p.gender, p.level,
       CASE WHEN s.userid IS NULL THEN 'inserted'
            WHEN [p.firstname, p.lastname, p.gender, p.level]
                 IS DISTINCT FROM [s.first_name, s.last_name, s.gender, s.level]
            THEN 'updated' ELSE 'unchanged' END
FROM latest_plays p LEFT JOIN stored s ON s.userid = p.userid
