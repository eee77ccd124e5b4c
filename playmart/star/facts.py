"""The three variants of the songplays fact table.

==========  ==================================  ==========  ===========================
variant     song join key                       duplicates  surrogate key
==========  ==================================  ==========  ===========================
warehouse   title, artist name                  dropped     sequential ID
lake        title, artist name, exact duration  kept        unique ID
hourly      title, artist name, duration        kept        hash of session ID and
            rounded to seconds                              start_time
==========  ==================================  ==========  ===========================

Unmatched plays are kept in the fact table with null song and artist IDs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, month, year

from playmart.functions import clock
from playmart.operators.screening import Rule, not_null
from playmart.schemas import Table, hourly, lake, warehouse
from playmart.star import dimensions
from playmart.star.matching import MatchRule, SongIndex, build_catalog, join_catalog

# Event columns that must be non-null for a play to be loaded into a fact table.
WAREHOUSE_REQUIRED_COLUMNS = (
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
)
HOURLY_REQUIRED_COLUMNS = ("ts", "userid", "sessionid")
# All event columns used to build a fact row.
FACT_SOURCE_COLUMNS = (*WAREHOUSE_REQUIRED_COLUMNS, "song", "artist", "length")

UNKEYED_SONGPLAYS = Table(
    "songplays",
    {
        name: data_type
        for name, data_type in warehouse.SONGPLAYS.columns.items()
        if name != "songplay_id"
    },
)

_PLAY_COLUMNS = (
    "userid AS user_id",
    "level",
    "song_id",
    "artist_id",
    "sessionid AS session_id",
    "location",
    "useragent AS user_agent",
)


def play_rules(required_columns: Iterable[str]) -> list[Rule]:
    """Return the validation rules for plays: non-null ``required_columns`` and a ``ts`` in the supported range."""
    return [
        *not_null(required_columns),
        Rule(
            "on_calendar",
            "ts",
            f"nvl(ts, 0) NOT BETWEEN {clock.EARLIEST} AND {clock.LATEST}",
        ),
    ]


def fact_rows(matched_plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Project matched plays to the eight fact columns common to all variants, plus ``extra_columns``."""
    return matched_plays.withColumn("start_time", clock.utc_second("ts")).selectExpr(
        "start_time", *_PLAY_COLUMNS, *extra_columns
    )


def warehouse_index(records: DataFrame) -> SongIndex:
    """Build the warehouse song index: one row per song_id, with the canonical artist name."""
    return SongIndex(build_catalog(records), MatchRule.TITLE_ARTIST)


def warehouse_songplays(plays: DataFrame, index: SongIndex) -> DataFrame:
    """Build the deduplicated warehouse fact rows, without surrogate keys."""
    return fact_rows(index.match(plays)).distinct()


def build_lake_index(records: DataFrame) -> SongIndex:
    """Build the lake song index: all song records, including duplicates, with the canonical artist name."""
    songs = join_catalog(records.select(*lake.SONGS.names), dimensions.artists(records))
    return SongIndex(songs, MatchRule.EXACT_DURATION, repeats=True)


def lake_songplays(
    plays: DataFrame, index: SongIndex, *extra_columns: str
) -> DataFrame:
    """Build the lake fact rows with ``year``, ``month`` and a string ``start_time``, without surrogate keys."""
    return fact_rows(index.match(plays), *extra_columns).withColumns(
        {
            "year": year("start_time"),
            "month": month("start_time"),
            "start_time": col("start_time").cast("string"),
        }
    )


def hourly_index(records: DataFrame, repeats: bool = True) -> SongIndex:
    """Build the hourly job's song index directly from the staged records."""
    return SongIndex(records, MatchRule.ROUNDED_DURATION, repeats)


def songplayid(session_column: str) -> Column:
    """Hash ``session_column`` and ``start_time`` into the hourly key. Plays in the same session and second collide."""
    return expr(f"md5(concat(string({session_column}), string(start_time)))")


def build_hourly_songplays(
    plays: DataFrame, index: SongIndex, *extra_columns: str
) -> DataFrame:
    """Build the hourly fact rows, including ``songplayid``."""
    fact = fact_rows(index.match(plays), *extra_columns)
    return fact.select(songplayid("session_id"), "*").toDF(
        *hourly.SONGPLAYS.names, *extra_columns
    )
