"""Storage layouts for the two most common access patterns: fact time range scans and song-to-artist joins."""

import math
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract, trunc

from playmart.concurrency import run_concurrently
from playmart.operators.joins import lookup
from playmart.schemas import Table, warehouse
from playmart.sinks import Database, Folder
from playmart.sinks.stored import conform_to_schema
from playmart.star import dimensions

SONGS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 4


def with_day_columns(df: DataFrame) -> DataFrame:
    """Add the date and month columns used by the ``Table.by_day`` layout."""
    start_date = col("start_time").cast("date")
    return df.withColumns(
        {"start_date": start_date, "start_month": trunc(start_date, "month")}
    )


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter a ``Table.by_day`` table to an inclusive date range, skipping files for other dates."""
    month_filter = col("start_month").between(start_date.replace(day=1), end_date)
    return df.filter(month_filter & col("start_date").between(start_date, end_date))


class TimeOrderedFact:
    """A fact table whose files are range-partitioned and sorted by ``start_time``.

    The files also include ``start_date`` because Spark can skip Parquet row groups using the statistics of a date
    column, but not those of a timestamp_ntz column.
    """

    def __init__(self, spark: SparkSession, parent: str, table: Table):
        self.folder = Folder(
            spark,
            parent,
            replace(table.with_columns(start_date="date"), range_by="start_time"),
        )

    def write(self, fact: DataFrame) -> None:
        """Overwrite the table."""
        self.folder.load(fact.withColumn("start_date", col("start_time").cast("date")))

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return rows from ``start`` (inclusive) to ``end`` (exclusive). Both are naive UTC datetimes."""
        lower_bound, upper_bound = (
            lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
        )
        return (
            self.folder.read()
            .filter(col("start_date").between(start.date(), end.date()))
            .filter(
                (col("start_time") >= lower_bound) & (col("start_time") < upper_bound)
            )
            .drop("start_date")
        )


def store_catalog_by_artist(
    database: Database, records: DataFrame, songs_table: Table = warehouse.SONGS
) -> None:
    """Write songs and artists with identical bucketing on artist_id, each sorted by its table's sort columns."""
    num_buckets = max(MIN_BUCKETS, math.ceil(records.count() / SONGS_PER_BUCKET))

    def write_bucketed(table: Table, df: DataFrame) -> None:
        # Rebalance to one write task per bucket, splitting buckets skewed by an artist with very many songs.
        bucketed = conform_to_schema(df, table).withColumn(
            "_bucket", pmod(F.hash("artist_id"), lit(num_buckets))
        )
        writer = (
            bucketed.hint("rebalance", "_bucket")
            .drop("_bucket")
            .write.bucketBy(num_buckets, "artist_id")
        )
        table_name = database[table].full_name
        path = database.folder_of(table)
        writer.sortBy(*table.sort_by).saveAsTable(
            table_name, format="parquet", mode="overwrite", path=path
        )

    run_concurrently(
        database.spark,
        [
            lambda: write_bucketed(songs_table, dimensions.songs(records)),
            lambda: write_bucketed(warehouse.ARTISTS, dimensions.artists(records)),
        ],
    )


def read_catalog_by_artist(
    database: Database, skew_threshold: int = 5 * SONGS_PER_BUCKET
) -> DataFrame:
    """Read the stored songs and add ``artist_name`` using a shuffle-free bucketed join.

    Each bucket is read by a single task, so if any bucket has more than ``skew_threshold`` songs, this falls back to
    a join that can be split across tasks.
    """
    songs = database[warehouse.SONGS].read()
    artists = (
        database[warehouse.ARTISTS]
        .read()
        .selectExpr("artist_id", "name AS artist_name")
    )
    bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
    is_balanced = (
        songs.groupBy(bucket_id).count().filter(col("count") > skew_threshold).isEmpty()
    )
    joined = (
        songs.join(artists, "artist_id")
        if is_balanced
        else lookup(songs, artists, ["artist_id"])
    )
    return joined.select(
        "song_id", "title", "year", "duration", "artist_id", "artist_name"
    )
