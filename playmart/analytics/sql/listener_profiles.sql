WITH ${with_plays},
heard AS (SELECT * FROM plays_once WHERE userid IS NOT NULL AND ts IS NOT NULL),
streaks AS (
    SELECT userid, count(*) AS days
    FROM (
        SELECT userid, play_date - (row_number() OVER (PARTITION BY userid ORDER BY play_date))::INT AS anchor
        FROM (SELECT DISTINCT userid, play_date FROM heard)
    )
    GROUP BY userid, anchor
),
habits AS (SELECT userid, sum(days)::INT AS active_days, max(days)::INT AS longest_streak FROM streaks GROUP BY userid),
favourites AS (
    SELECT userid, artist AS top_artist, count(*) AS top_plays
    FROM heard
    WHERE artist IS NOT NULL
    GROUP BY userid, artist
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, artist) = 1
)
SELECT userid AS user_id, plays, artists, active_days, longest_streak, top_artist,
       coalesce(top_plays, 0) AS top_artist_plays
FROM (SELECT userid, count(*) AS plays, count(DISTINCT artist) AS artists FROM heard GROUP BY userid)
JOIN habits USING (userid)
LEFT JOIN favourites USING (userid)
