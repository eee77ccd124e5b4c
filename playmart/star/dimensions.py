"""Build the four dimension tables. Conflicting rows for an ID are deduplicated deterministically to one whole row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from playmart.functions import clock
from playmart.operators.ranking import first_row, greatest_row
from playmart.schemas import warehouse
from playmart.star.events import filter_not_null, filter_plays

# Sort order for a user's plays. Attribute values break ties, so the result is independent of arrival order.
RECENCY_ORDER = ("last_ts", "level", "gender", "last_name", "first_name")


def songs(records_df: DataFrame) -> DataFrame:
    """Return one row per song_id, preferring the latest year so that a known year takes precedence over 0 and null."""
    sort_order = [
        desc_nulls_last("year"),
        *map(asc_nulls_last, ("title", "artist_id", "duration")),
    ]
    return first_row(
        filter_not_null(records_df, "song_id").select(*warehouse.SONGS.names),
        ["song_id"],
        sort_order,
    )


def artists(records_df: DataFrame) -> DataFrame:
    """Return one row per artist_id.

    Prefer the name that sorts first, which avoids featured-artist credits, then a non-null location.
    """
    candidates_df = filter_not_null(records_df, "artist_id").selectExpr(
        "artist_id",
        "artist_name AS name",
        "artist_location AS location",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
    )
    return first_row(
        candidates_df,
        ["artist_id"],
        [asc_nulls_last(name) for name in candidates_df.columns[1:]],
    )


def extract_user_records(events_df: DataFrame) -> DataFrame:
    """Extract the user attributes and event timestamp (``last_ts``) from each play."""
    return filter_plays(events_df, "userid").selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts AS last_ts",
    )


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest record for each user."""
    return greatest_row(sightings, ["user_id"], RECENCY_ORDER).select(
        *sightings.columns
    )


def users(events_df: DataFrame) -> DataFrame:
    """Return one row per user who played a song, with attributes from their latest play."""
    return latest_sightings(extract_user_records(events_df)).drop("last_ts")


def time(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``start_time`` with its calendar attributes (Sunday = 0)."""
    return (
        filter_not_null(df, "start_time")
        .select("start_time")
        .distinct()
        .withColumns(clock.calendar_parts("start_time"))
    )


def build_time_dimension(events_df: DataFrame) -> DataFrame:
    """Build the time dimension, with one row for each second in which a play started."""
    return time(
        filter_plays(events_df, "ts").select(clock.utc_second("ts").alias("start_time"))
    )


def build_lake_time_dimension(events_df: DataFrame) -> DataFrame:
    """Build the data lake time dimension, with one row per distinct millisecond play timestamp.

    ``start_time`` is a string with second precision, and Sunday = 1.
    """
    times_df = (
        filter_plays(events_df, "ts")
        .select("ts")
        .distinct()
        .select(clock.utc_second("ts").alias("start_time"))
    )
    calendar_df = times_df.withColumns(clock.calendar_parts("start_time", sunday=1))
    return calendar_df.withColumn("start_time", col("start_time").cast("string"))
