WITH plays AS MATERIALIZED (SELECT *, row_number() OVER () AS play_no FROM staging_events WHERE page = 'NextSong'),
rules(rule) AS (VALUES ('title_artist'), ('exact_duration'), ('rounded_duration')),
tried AS (
    SELECT rule, play_no,
           CASE WHEN rule = 'title_artist' OR rule = 'exact_duration' AND duration = length
                  OR rule = 'rounded_duration' AND round(duration) = round(length) THEN song_id END AS found
    FROM rules, (SELECT * FROM plays LEFT JOIN staging_songs ON title = song AND artist_name = artist)
),
per_play AS (SELECT rule, play_no, count(found) AS records, count(DISTINCT found) AS songs FROM tried GROUP BY ALL)
SELECT rule, count(play_no) AS plays, count(*) FILTER (records > 0) AS matched_plays,
       count(*) FILTER (songs > 1) AS ambiguous_plays,
       coalesce(sum(if(records = 0, 1, records)), 0)::BIGINT AS fact_rows
FROM rules LEFT JOIN per_play USING (rule)
GROUP BY rule
