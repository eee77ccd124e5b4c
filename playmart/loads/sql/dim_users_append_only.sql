WITH ${with_plays}
SELECT * FROM prior_users
UNION ALL
SELECT userid, firstname, lastname, gender, level FROM latest_plays
