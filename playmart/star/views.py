"""SQL access for analysts: temp views of the five star schema tables and a denormalized query over them."""

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import run_concurrently
from playmart.operators.joins import broadcast_if_small, materialize_lookup
from playmart.star import dimensions
from playmart.star.events import filter_plays
from playmart.star.facts import warehouse_songplays
from playmart.star.matching import MatchRule, SongIndex, join_catalog
from playmart.workspace import materialize

# At one row per second, the time dimension soon gets too large to broadcast, so compute its attributes inline.
WIDE_PLAYS_SQL = """
SELECT p.start_time, p.user_id, p.session_id, p.level, p.song_id,
       c.title, c.year AS song_year, c.artist_name,
       hour(p.start_time) AS hour, dayofweek(p.start_time) - 1 AS weekday, u.level AS user_level
FROM songplays p
LEFT JOIN users u ON u.user_id = p.user_id
LEFT JOIN songs_with_artists c ON c.song_id = p.song_id
"""


def register_star(events: DataFrame, records: DataFrame) -> None:
    """Build the star schema and register the temp views songplays, songs, artists, users and time.

    A sixth view, songs_with_artists, provides song and artist attributes in a single join. The tables are materialized
    so queries don't recompute them, and small dimensions are broadcast in every join. Only time is derived from the
    materialized fact table at query time.
    """
    spark = events.sparkSession

    def register_view(name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(name)
        return df

    def register_songs_and_fact() -> None:
        songs, artists = run_concurrently(
            spark,
            [
                lambda: register_view(
                    "songs", materialize_lookup(dimensions.songs(records))
                ),
                lambda: register_view(
                    "artists", materialize_lookup(dimensions.artists(records))
                ),
            ],
        )
        catalog = materialize(join_catalog(songs, artists), "catalog")
        register_view("songs_with_artists", broadcast_if_small(catalog))
        fact = warehouse_songplays(
            filter_plays(events), SongIndex(catalog, MatchRule.TITLE_ARTIST)
        )
        register_view(
            "time",
            dimensions.time(register_view("songplays", materialize(fact, "songplays"))),
        )

    run_concurrently(
        spark,
        [
            register_songs_and_fact,
            lambda: register_view(
                "users", materialize_lookup(dimensions.users(events))
            ),
        ],
    )


def wide_plays(spark: SparkSession) -> DataFrame:
    """Return every row of the songplays view, enriched with attributes from all four dimensions."""
    return spark.sql(WIDE_PLAYS_SQL)
