SELECT *, count(*) AS copies FROM prior_songplays GROUP BY ALL
