"""Warehouse job: a full refresh of two staging tables and the star schema in a database."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, pmod, xxhash64

from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.operators.numbering import number_groups
from playmart.operators.ranking import greatest_row
from playmart.operators.screening import violates_any, declared_rules, validate_rows
from playmart.schemas.warehouse import (
    DAILY_SONGPLAYS,
    DAILY_TIME,
    STAGING_EVENTS,
    STAGING_SONGS,
    TABLES,
    USERS,
)
from playmart.sinks import Database, LoadMode
from playmart.sources.raw_files import read_lines, read_small_files
from playmart.staging.load import stage_into_tables
from playmart.staging.records import RecordFormat
from playmart.star import dimensions
from playmart.star.events import filter_plays
from playmart.star.facts import (
    WAREHOUSE_REQUIRED_COLUMNS,
    play_rules,
    warehouse_songplays,
)
from playmart.star.matching import MatchRule, SongIndex
from playmart.star.storage import (
    read_catalog_by_artist,
    store_catalog_by_artist,
    with_day_columns,
)
from playmart.workspace import cached

PLAYS_PER_SLICE = 1_000_000

QUARANTINES = tuple(
    table.rejects() for table in (STAGING_EVENTS, STAGING_SONGS, USERS, DAILY_SONGPLAYS)
)

# The songs dimension requires a year, so records without one are quarantined during staging.
_SONG_FORMAT = RecordFormat.by_name(
    replace(STAGING_SONGS, required=(*STAGING_SONGS.required, "year"))
)


def reset_warehouse(spark: SparkSession, database_name: str) -> None:
    """Drop the seven warehouse tables if they exist and recreate them empty."""
    Database(spark, database_name).reset(TABLES)


def run_warehouse_job(
    spark: SparkSession,
    log_folder: str,
    json_paths: DataFrame,
    song_folder: str,
    database_name: str,
) -> None:
    """Recreate the tables, stage the raw files, then load the four dimensions followed by the fact table.

    ``json_paths`` holds the (column_no, json_path) mapping for the event log. Rows that violate a declared constraint
    are written to the target's ``..._rejects`` table with the rejection reason.

    Songs and artists share the same bucketing, so joining them needs no shuffle. The fact and time tables are
    partitioned by month, and each file holds whole days or a slice of one day. Use ``star.storage.filter_date_range``
    to read a date range.
    """
    database = Database(spark, database_name)
    database.reset(TABLES + QUARANTINES)

    def stage_records(lines: DataFrame, record_format: RecordFormat) -> None:
        stage_into_tables(
            lines,
            record_format,
            database[record_format.table],
            database[record_format.table.rejects()],
        )

    run_concurrently(
        spark,
        [
            lambda: stage_records(
                read_lines(spark, log_folder),
                RecordFormat.by_paths(STAGING_EVENTS, json_paths),
            ),
            lambda: stage_records(read_small_files(spark, song_folder), _SONG_FORMAT),
        ],
    )

    songs = database[STAGING_SONGS].read()
    plays, rejected = validate_rows(
        filter_plays(database[STAGING_EVENTS].read()),
        play_rules(WAREHOUSE_REQUIRED_COLUMNS),
    )
    time_dim = with_day_columns(dimensions.build_time_dimension(plays)).hint(
        "rebalance", "start_date"
    )
    run_concurrently(
        spark,
        [
            lambda: store_catalog_by_artist(database, songs),
            lambda: _insert_users(database, plays),
            lambda: database[DAILY_TIME].load(time_dim, LoadMode.APPEND),
            lambda: database[DAILY_SONGPLAYS.rejects()].load(rejected, LoadMode.APPEND),
        ],
    )

    index = SongIndex(read_catalog_by_artist(database), MatchRule.TITLE_ARTIST)
    database[DAILY_SONGPLAYS].load(
        _number_rows_by_day(warehouse_songplays(plays, index), plays), LoadMode.APPEND
    )


def _number_rows_by_day(fact: DataFrame, plays: DataFrame) -> DataFrame:
    """Cluster fact rows by day for writing, salting high-volume days, and assign each row a ``songplay_id``.

    The broadcast side of the join has only one row per day.
    """
    daily_counts = plays.groupBy(clock.utc_date("ts").alias("start_date")).count()
    slice_counts = daily_counts.select(
        "start_date", ceil(col("count") / PLAYS_PER_SLICE).alias("slice")
    )
    joined = with_day_columns(fact).join(broadcast(slice_counts), "start_date")
    salted = joined.withColumn("slice", pmod(xxhash64(*fact.columns), col("slice")))
    return number_groups(salted, "songplay_id", ["start_date", "slice"])


def _insert_users(database: Database, plays: DataFrame) -> None:
    """Insert each user's latest valid record, and quarantine users that have no valid record."""
    rules = declared_rules(USERS)
    records = dimensions.extract_user_records(plays).withColumn(
        "fits", ~violates_any(rules)
    )
    with cached(
        greatest_row(records, ["user_id"], ["fits", *dimensions.RECENCY_ORDER]).select(
            *USERS.names
        )
    ) as users:
        accepted, rejected = validate_rows(users, rules)
        database[USERS].load(accepted, LoadMode.APPEND)
        database[USERS.rejects()].load(rejected, LoadMode.APPEND)
