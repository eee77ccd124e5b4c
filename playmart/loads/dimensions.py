"""Incremental loads for stored dimension tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, make_date, struct, when

from playmart.operators.joins import broadcast_if_small, prefilter_by_keys
from playmart.operators.ranking import greatest_row
from playmart.schemas import Table, hourly, warehouse
from playmart.sinks import LoadMode, MergingFolder, StoredTable
from playmart.star import dimensions
from playmart.workspace import cached, materialize

MERGED_USERS = replace(hourly.USERS, sort_by=("userid",)).with_columns(
    outcome="string", merge_no="bigint"
)
MERGED_SONGS = Table("songs", warehouse.SONGS.columns).with_columns(
    first_loaded="date", last_loaded="date"
)
INFERRED_USERS = hourly.USERS.with_columns(is_inferred="boolean")
MONTHLY_TIME = replace(
    warehouse.TIME, partition_by=("year", "month"), cluster_by=("week",)
)

_USER_ATTRIBUTES = ("first_name", "last_name", "gender", "level")


class MergedUsers:
    """A users dimension where each merge writes only the inserted and updated rows, as one atomic version."""

    def __init__(self, spark: SparkSession, parent: str):
        self._rows = MergingFolder(spark, parent, MERGED_USERS, self._newest)

    def read(self) -> DataFrame:
        """Return one row per user. ``outcome`` is inserted, updated or unchanged, according to the latest merge."""
        outcome = when(
            col("merge_no") == self._rows.version(), col("outcome")
        ).otherwise("unchanged")
        return self._rows.read().withColumn("outcome", outcome).drop("merge_no")

    def adopt(self, users: DataFrame) -> None:
        """Initialize from an existing dimension, deduplicating the user ids repeated by append-only loads."""
        self._add(
            greatest_row(
                users, ["userid"], ["level", "gender", "last_name", "first_name"]
            ),
            lit("inserted"),
        )

    def merge(self, events: DataFrame) -> None:
        """Upsert each user as of their latest play. A small batch reads and shuffles only the users it contains."""
        incoming = materialize(
            dimensions.users(events).withColumnRenamed("user_id", "userid"), "users"
        )
        candidates = prefilter_by_keys(self._rows.read_unmerged(), incoming, "userid")
        existing = self._newest(
            candidates.join(
                broadcast_if_small(incoming.select("userid")), "userid", "left_semi"
            )
        )
        attributes = struct(*_USER_ATTRIBUTES)
        joined = incoming.join(
            existing.select("userid", attributes.alias("old")), "userid", "left"
        )
        self._add(
            joined.filter(~attributes.eqNullSafe(col("old"))),
            expr("IF(old IS NULL, 'inserted', 'updated')"),
        )

    def _add(self, users: DataFrame, outcome: Column) -> None:
        version = self._rows.version() + 1
        self._rows.add(
            users.withColumns(
                {"outcome": outcome, "merge_no": lit(version).cast("bigint")}
            ),
            version,
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return greatest_row(df, ["userid"], ["merge_no", *_USER_ATTRIBUTES, "outcome"])


def open_merged_songs(spark: SparkSession, parent: str) -> MergingFolder:
    """Open a songs dimension that keeps the latest record for each song, regardless of arrival order."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        order_by = ["last_loaded", "year", "title", "artist_id", "duration"]
        return greatest_row(
            df, ["song_id"], order_by, F.min("first_loaded").alias("first_loaded")
        )

    return MergingFolder(spark, parent, MERGED_SONGS, get_latest_records)


def merge_songs(target: MergingFolder, updates: DataFrame) -> None:
    """Upsert song records into a table from ``open_merged_songs``. A small batch doesn't rewrite the other songs."""
    incoming = updates.selectExpr(
        *warehouse.SONGS.names, "load_date AS first_loaded", "load_date AS last_loaded"
    )
    target.add(incoming, target.version() + 1)


def add_inferred_users(target: StoredTable, fact: DataFrame) -> None:
    """Append an inferred member to an ``INFERRED_USERS`` table for each user found only in the hourly fact table.

    This keeps inner joins to the dimension from dropping plays. The fact table provides only the user's latest level.
    """
    latest_plays = greatest_row(fact, ["userid"], ["start_time", "level"])
    missing_users = latest_plays.join(
        target.read().select("userid").distinct(), "userid", "left_anti"
    )
    target.load(
        missing_users.select("userid", "level", lit(True)),
        LoadMode.APPEND,
        ["userid", "level", "is_inferred"],
    )


def extend_time_dimension(target: StoredTable, timestamps: DataFrame) -> None:
    """Append missing ``start_time`` values to a ``MONTHLY_TIME`` table, reading only the affected month partitions."""
    with cached(dimensions.time(timestamps)) as incoming:
        month = make_date("year", "month", lit(1))
        existing = target.read().filter(
            month.isin(incoming.agg(collect_set(month)).first()[0])
        )
        target.load(incoming.join(existing, "start_time", "left_anti"), LoadMode.APPEND)
