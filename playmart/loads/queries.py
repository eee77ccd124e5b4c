"""Incremental loads that read tables from a data directory and write new tables to the working directory."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    last_day,
    lit,
    trunc,
)

from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.loads import dimensions, facts, levels
from playmart.loads.erasure import (
    ErasureTarget,
    erase_users,
    extract_user_id,
    count_rows_per_user,
)
from playmart.loads.from_sql import load_from_sql
from playmart.loads.rematch import RematchedFact, get_earliest_records
from playmart.operators.joins import union_all
from playmart.operators.screening import violates_any, not_null
from playmart.schemas import Table, hourly, inputs
from playmart.schemas.table import DAY_COLUMNS
from playmart.sinks import Folder, LoadMode, VersionedFolder
from playmart.sinks.replacement import source_file
from playmart.sinks.upkeep import compact
from playmart.sources.archive import restore_hourly_files
from playmart.sources.tables import read_table, read_staged_events, read_staged_songs
from playmart.staging.records import with_json_object
from playmart.star.dimensions import users
from playmart.star.events import filter_not_null, filter_plays
from playmart.star.facts import (
    HOURLY_REQUIRED_COLUMNS,
    hourly_index,
    build_lake_index,
    warehouse_index,
)
from playmart.star.storage import with_day_columns
from playmart.workspace import materialize, new_folder_path

SECOND_LOAD_START_DATE = date(2025, 1, 1)

DAILY_PLAYS = Table(
    "daily_plays",
    {
        "play_date": "date",
        "userid": "bigint",
        "level": "string",
        "weekday": "string",
        "plays": "bigint",
        "longest_song": hourly.WHOLE_DECIMAL,
    },
)
STORED_PLAYS_BY_DAY_SQL = """
    SELECT date(start_time) AS day, userid, level, dayofweek(start_time) - 1, count(*)
    FROM prior_songplays
    GROUP BY ALL
"""
STAGED_PLAYS_BY_DAY_SQL = """
    SELECT max(length), count(*), dayofweek(day) - 1, level, userid, day
    FROM (SELECT *, date_from_unix_date(int(floor(ts / 86400000))) AS day FROM staging_events)
    WHERE page = 'NextSong' AND ts IS NOT NULL
    GROUP BY ALL
"""


def dim_users_append_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each user's latest values to the stored users dimension, leaving existing rows unchanged.

    Returns the full table. There is no deduplication, so a returning user has multiple rows.
    """
    target = Folder(spark, new_folder_path(spark, "loads"), hourly.USERS)
    target.load(read_table(spark, data_dir, inputs.PRIOR_USERS))
    target.load(
        users(read_staged_events(spark, data_dir)),
        LoadMode.APPEND,
        columns=hourly.USERS.names,
    )
    return target.read()


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest values into the stored users dimension and report the outcome.

    Returns one row per user, marked inserted, updated or unchanged. Users without new plays are retained.
    """
    target = dimensions.MergedUsers(spark, new_folder_path(spark, "loads"))
    target.adopt(read_table(spark, data_dir, inputs.PRIOR_USERS))
    target.merge(read_staged_events(spark, data_dir))
    return target.read()


def dim_songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue into a songs dimension in monthly batches, keeping the latest record for each song.

    Returns one row per song, with its first and last load dates.
    """
    target = dimensions.open_merged_songs(spark, new_folder_path(spark, "loads"))
    staged_songs = read_staged_songs(spark, data_dir)
    months = staged_songs.select(
        trunc("load_date", "month"), last_day("load_date")
    ).distinct()
    for month_start, month_end in sorted(months.collect()):
        dimensions.merge_songs(
            target,
            staged_songs.filter(col("load_date").between(month_start, month_end)),
        )
    return target.read()


def dim_users_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inferred member for each user who is in the stored fact table but missing from the users dimension.

    Returns the full table. An inferred member has is_inferred set, the level of the user's latest play and no name.
    """
    target = Folder(spark, new_folder_path(spark, "loads"), dimensions.INFERRED_USERS)
    target.load(
        read_table(spark, data_dir, inputs.PRIOR_USERS).withColumn(
            "is_inferred", lit(False)
        )
    )
    dimensions.add_inferred_users(
        target, read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS)
    )
    return target.read()


def dim_time_append(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_START_DATE
) -> DataFrame:
    """Append new timestamps to the time dimension in two successive loads, without rescanning the fact table.

    Returns the full table, which equals dim_time. The grain is one second; a timestamp in both loads is stored once.
    """
    target = Folder(spark, new_folder_path(spark, "loads"), dimensions.MONTHLY_TIME)
    for events in _split_into_batches(read_staged_events(spark, data_dir), split_date):
        dimensions.extend_time_dimension(
            target,
            filter_plays(events, "ts").select(
                clock.utc_second("ts").alias("start_time")
            ),
        )
    return target.read()


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's history of free and paid periods, for point-in-time joins with plays.

    Returns one row per user and version. A period ends when the next one starts, and the last is current.
    """
    return levels.build_level_history(read_staged_events(spark, data_dir))


def plays_by_account_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per free or paid period, to compare listening before and after a level change.

    Returns the rows of user_level_history with their play counts and active days. Duplicate events count once.
    """
    events = read_staged_events(spark, data_dir)
    return levels.count_plays_per_period(
        events, materialize(levels.build_level_history(events), "periods")
    )


def fact_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged plays to the stored fact table, then rerun the load to show that it is idempotent.

    Returns the full table. Existing rows are unchanged, and each new row is appended once even if the input
    has duplicates.
    """
    output_dir = new_folder_path(spark, "loads")
    target = Folder(spark, output_dir, facts.APPENDED_SONGPLAYS)
    rejects = Folder(spark, output_dir, facts.REJECTED_PLAYS)
    target.load(with_day_columns(read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS)))
    index = hourly_index(read_staged_songs(spark, data_dir), repeats=False)
    for _ in range(2):
        facts.append_once(
            target, rejects, read_staged_events(spark, data_dir), index, load_no=1
        )
    return target.read().drop(*DAY_COLUMNS)


def fact_identity_append(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_START_DATE
) -> DataFrame:
    """Load the warehouse fact table in two batches; the second continues the songplay_id sequence of the first.

    Returns the full table, with each row's load_no. IDs start at 0, have no gaps and never change.
    """
    output_dir = new_folder_path(spark, "loads")
    target = Folder(spark, output_dir, facts.NUMBERED_SONGPLAYS)
    rejects = Folder(spark, output_dir, facts.REJECTED_PLAYS)
    index = warehouse_index(read_staged_songs(spark, data_dir))
    for load_no, events in enumerate(
        _split_into_batches(read_staged_events(spark, data_dir), split_date), start=1
    ):
        facts.append_numbered(target, rejects, events, index, load_no)
    return target.read().drop(*DAY_COLUMNS)


def fact_month_refresh(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_START_DATE
) -> DataFrame:
    """Write the lake's monthly fact partitions, refresh them with later batches, and count each month's rows.

    Returns one row per year and month: total rows, rows matched to a song, and rows added by the refresh.
    """
    target = Folder(spark, new_folder_path(spark, "loads"), facts.MONTHLY_SONGPLAYS)
    index = build_lake_index(read_staged_songs(spark, data_dir))
    for events in _split_into_batches(read_staged_events(spark, data_dir), split_date):
        facts.refresh_months(target, events, index)
    return (
        target.read()
        .groupBy("year", "month")
        .agg(
            count("*").alias("fact_rows"),
            count("song_id").alias("matched_rows"),
            count_if(col("log_date") >= split_date).alias("added_rows"),
        )
    )


def fact_repair_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates that reruns appended to a fact table, and report how many copies each row had.

    Returns one row per distinct stored row. Rows that only share a songplayid are different plays and are all kept.
    """
    target = VersionedFolder(
        spark, new_folder_path(spark, "loads"), facts.COUNTED_SONGPLAYS
    )
    target.publish(
        read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS).withColumn("copies", lit(1))
    )
    facts.merge_duplicate_rows(target)
    return target.read()


def fact_rematch_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill song and artist IDs on stored plays of late-arriving songs.

    Returns one row per updated play, with the number of days between its log_date and the song's load_date.
    """
    target = RematchedFact(spark, new_folder_path(spark, "loads"))
    earliest_records = get_earliest_records(read_staged_songs(spark, data_dir))
    target.add_plays(read_staged_events(spark, data_dir), earliest_records)
    target.rematch(earliest_records)
    return (
        target.read()
        .withColumn("days_waited", datediff("load_date", "log_date"))
        .filter("days_waited > 0")
        .select(
            "start_time",
            "user_id",
            "session_id",
            "log_date",
            "song_id",
            "artist_id",
            "days_waited",
        )
    )


def fact_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the small files left by hourly appends and compact each month, simulating an interruption and a restart.

    Returns the full fact table, each row with its month's file count before and after compaction.
    """
    partition_cols = ["year", "month"]
    target = Folder(
        spark,
        new_folder_path(spark, "loads"),
        hourly.SONGPLAYS.partitioned(year="int", month="int"),
    )
    restore_hourly_files(
        read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS), target.path
    )

    def count_files(count_col: str) -> DataFrame:
        return (
            target.read(source_file().alias("file"))
            .groupBy(*partition_cols)
            .agg(count_distinct("file").alias(count_col))
        )

    def simulate_interruption() -> None:
        raise InterruptedError

    counts_before = materialize(count_files("files_before"), "files")
    with suppress(InterruptedError):
        compact(
            target,
            [row.asDict() for row in counts_before.select(*partition_cols).take(1)],
            before_commit=simulate_interruption,
        )
    compact(target)
    return (
        target.read()
        .join(
            broadcast(counts_before.join(count_files("files_after"), partition_cols)),
            partition_cols,
        )
        .drop(*partition_cols)
    )


def sql_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a daily plays table from SQL queries and column lists: append, truncate and reload, then append again.

    Returns the full table: one row per day, user and level from each of the stored fact table and the staged plays.
    """
    target = Folder(spark, new_folder_path(spark, "loads"), DAILY_PLAYS)
    source_tables = (inputs.PRIOR_SONGPLAYS, inputs.STAGING_EVENTS)
    sources = {
        table.name: read_table(spark, data_dir, table) for table in source_tables
    }
    load = partial(load_from_sql, target, sources=sources, null_if_unfit=True)
    load(STAGED_PLAYS_BY_DAY_SQL, DAILY_PLAYS.names[::-1], LoadMode.APPEND)
    load(STORED_PLAYS_BY_DAY_SQL, DAILY_PLAYS.names[:-1])
    load(STAGED_PLAYS_BY_DAY_SQL, DAILY_PLAYS.names[::-1], LoadMode.APPEND)
    return target.read()


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to stored copies of the raw, staging, fact, dimension and quarantine tables.

    Returns before and after row counts per table and requesting user; all other rows count under a null userid.
    """
    events = read_staged_events(spark, data_dir)
    output_dir = new_folder_path(spark, "loads")
    lines = union_all(
        read_table(spark, data_dir, table)
        for table in (inputs.LOG_LINES, inputs.LOG_CORRECTIONS)
    )
    sources = {
        "staging_events": events,
        "songplays": read_table(spark, data_dir, inputs.PRIOR_SONGPLAYS),
        "users": read_table(spark, data_dir, inputs.PRIOR_USERS),
        "refused_plays": filter_plays(events).filter(
            violates_any(not_null(HOURLY_REQUIRED_COLUMNS))
        ),
        "raw_lines": lines,
        "rejected_lines": with_json_object(lines)
        .filter("object IS NULL")
        .drop("object"),
    }

    def create_target(name: str, df: DataFrame) -> ErasureTarget:
        folder = Folder(spark, output_dir, Table(name, dict(df.dtypes)))
        folder.load(df)
        return ErasureTarget(
            folder, extract_user_id("line") if "line" in df.columns else col("userid")
        )

    targets = run_concurrently(
        spark, [partial(create_target, *source) for source in sources.items()]
    )
    user_ids = filter_not_null(
        read_table(spark, data_dir, inputs.ERASURE_REQUESTS), "userid"
    ).select("userid")
    counts_before = materialize(
        count_rows_per_user(user_ids, targets).withColumnRenamed(
            "row_count", "rows_before"
        ),
        "before",
    )
    erase_users(user_ids, targets)
    all_counts = union_all(
        [
            counts_before,
            count_rows_per_user(user_ids, targets).withColumnRenamed(
                "row_count", "rows_after"
            ),
        ]
    )
    totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    return all_counts.groupBy("table_name", "userid").agg(*totals)


def _split_into_batches(events: DataFrame, split_date: date) -> list[DataFrame]:
    return [
        events.filter(col("log_date") < split_date),
        events.filter(col("log_date") >= split_date),
    ]
