SELECT *, false AS is_inferred FROM prior_users
UNION ALL BY NAME
SELECT userid, level, true AS is_inferred
FROM prior_songplays ANTI JOIN prior_users USING (userid)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY start_time DESC, level DESC NULLS LAST) = 1
