plays AS (
    SELECT *, epoch_ms(ts // 1000 * 1000) AS start_time, epoch_ms(ts)::DATE AS play_date
    FROM staging_events
    WHERE page = 'NextSong'
),
plays_once AS (SELECT DISTINCT * EXCLUDE (log_date) FROM plays),
latest_plays AS (
    SELECT * FROM plays
    WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid
        ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, gender DESC NULLS LAST,
                 lastname DESC NULLS LAST, firstname DESC NULLS LAST
    ) = 1
)
