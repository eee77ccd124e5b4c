-- For apps, whose user agents read Client/1.0 (System 12; device). Browsers are recognised by further patterns.
WITH ${with_plays}
SELECT nullif(regexp_extract(ltrim(useragent, '" '), '^([^/" (]+)/', 1), '') AS client,
       nullif(trim(regexp_extract(details[1], '^\D*')), '') AS system, nullif(trim(details[2]), '') AS device,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (SELECT *, string_split(regexp_extract(useragent, '\(([^)]*)', 1), ';') AS details FROM plays_once)
GROUP BY ALL
