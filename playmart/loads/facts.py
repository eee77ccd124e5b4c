"""Incremental loads and repairs for stored fact tables.

Appends deduplicate against the stored rows instead of tracking completed loads. This makes reruns
idempotent, and an interrupted load is completed by the next run.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    struct,
    xxhash64,
    year,
)

from playmart.concurrency import run_concurrently, get_target_parallelism
from playmart.functions import clock
from playmart.operators.joins import KEY_BYTES, broadcast_limit
from playmart.operators.numbering import number_rows
from playmart.operators.repeats import unseen_rows, find_new_rows_by_key
from playmart.operators.screening import validate_rows
from playmart.schemas import hourly, lake, warehouse
from playmart.sinks import LoadMode, StoredTable, VersionedFolder
from playmart.star import facts
from playmart.star.events import filter_plays
from playmart.star.matching import SongIndex
from playmart.star.storage import with_day_columns
from playmart.workspace import materialize

APPENDED_SONGPLAYS = hourly.SONGPLAYS.by_day()
NUMBERED_SONGPLAYS = warehouse.SONGPLAYS.with_columns(load_no="int").by_day()
# Quarantine table for the append loads. Rerunning a load overwrites its own partition.
REJECTED_PLAYS = warehouse.SONGPLAYS.rejects().partitioned(load_no="int")
MONTHLY_SONGPLAYS = lake.SONGPLAYS.with_columns(log_date="date")
COUNTED_SONGPLAYS = hourly.SONGPLAYS.with_columns(copies="bigint")

# Each task compares this many batch rows, and as many stored rows, in memory.
_ROWS_PER_TASK = 500_000


def find_new_rows(
    target: StoredTable,
    batch: DataFrame,
    session_col: str = "session_id",
    **derived_cols: Column,
) -> DataFrame:
    """Return the distinct ``batch`` rows missing from a ``Table.by_day`` table. ``batch`` should be stored or cached.

    Reads only the partitions and days present in ``batch``. A few late-arriving plays can span weeks of stored rows,
    so if the batch's keys can be broadcast, only stored rows matching on ``session_col`` and start_time are shuffled.
    A larger batch is compared per session, with the number of tasks scaled to its size.

    ``derived_cols`` are computed from the columns of ``batch``, so they need not be shuffled. They are still
    compared: a stored row with a different value in any of them matches no incoming row.
    """
    days, row_count = batch.agg(
        collect_set(col("start_time").cast("date")), count("*")
    ).first()
    partitions = [
        {"start_month": month} for month in {day.replace(day=1) for day in days}
    ]
    existing = target.read_partitions(partitions).filter(col("start_date").isin(days))
    for name, value in derived_cols.items():
        existing = existing.filter(col(name).eqNullSafe(value))
    if row_count * KEY_BYTES <= broadcast_limit(batch.sparkSession):
        join_key = xxhash64(session_col, "start_time")
        existing = existing.join(
            broadcast(batch.select(join_key.alias("_key"))),
            join_key == col("_key"),
            "left_semi",
        )
        new_rows = unseen_rows(batch, existing)
    else:
        new_rows = find_new_rows_by_key(
            batch,
            existing,
            session_col,
            max(
                get_target_parallelism(batch.sparkSession), row_count // _ROWS_PER_TASK
            ),
        )
    return with_day_columns(new_rows.withColumns(derived_cols))


def validate_and_append(
    plays: DataFrame,
    required_cols: Sequence[str],
    build: Callable[[DataFrame], DataFrame],
    append: Callable[[DataFrame], None],
    rejects: StoredTable,
    rejects_partition: Mapping[str, object],
) -> None:
    """Build, materialize and ``append`` fact rows from the valid plays, and quarantine the invalid plays."""
    valid_plays, invalid_plays = validate_rows(plays, facts.play_rules(required_cols))
    write_tasks = [
        lambda: append(materialize(build(valid_plays), "batch")),
        lambda: rejects.load(invalid_plays, partition=rejects_partition),
    ]
    run_concurrently(plays.sparkSession, write_tasks)


def append_once(
    target: StoredTable,
    rejects: StoredTable,
    events: DataFrame,
    index: SongIndex,
    load_no: int,
) -> None:
    """Append the hourly fact rows that are not already in ``APPENDED_SONGPLAYS``.

    All columns are compared, since different plays can share a songplayid.
    """

    def build(plays: DataFrame) -> DataFrame:
        return facts.fact_rows(index.match(plays, stored=True)).toDF(
            *hourly.SONGPLAYS.names[1:]
        )

    def append(batch: DataFrame) -> None:
        target.load(
            find_new_rows(
                target, batch, "sessionid", songplayid=facts.songplayid("sessionid")
            ),
            LoadMode.APPEND,
        )

    validate_and_append(
        filter_plays(events),
        facts.HOURLY_REQUIRED_COLUMNS,
        build,
        append,
        rejects,
        {"load_no": load_no},
    )


def append_numbered(
    target: StoredTable,
    rejects: StoredTable,
    events: DataFrame,
    index: SongIndex,
    load_no: int,
) -> None:
    """Append new warehouse fact rows to ``NUMBERED_SONGPLAYS``, continuing its songplay_id sequence."""

    def build(plays: DataFrame) -> DataFrame:
        return facts.fact_rows(index.match(plays, stored=True))

    def append(batch: DataFrame) -> None:
        first_id = target.next_id("songplay_id")
        numbered = number_rows(find_new_rows(target, batch), "songplay_id", first_id)
        target.load(numbered.withColumn("load_no", lit(load_no)), LoadMode.APPEND)
        target.note_next_id(first_id + numbered.count())

    validate_and_append(
        filter_plays(events),
        facts.WAREHOUSE_REQUIRED_COLUMNS,
        build,
        append,
        rejects,
        {"load_no": load_no},
    )


def refresh_months(target: StoredTable, events: DataFrame, index: SongIndex) -> None:
    """Append complete daily batches to ``MONTHLY_SONGPLAYS``, reading and writing only the affected month partitions.

    The lake preserves duplicate plays, so a row is stored as many times as it occurs in its batch (``log_date``).
    """
    plays = filter_plays(events, "ts")
    day = clock.utc_date("ts")
    month = struct(year(day).alias("year"), F.month(day).alias("month"))
    affected_months, min_log_date, max_log_date = plays.agg(
        collect_set(month), F.min("log_date"), F.max("log_date")
    ).first()
    partitions = [row.asDict() for row in affected_months]
    existing = target.read_partitions(partitions).filter(
        col("log_date").between(min_log_date, max_log_date)
    )
    new_rows = facts.lake_songplays(plays, index, "log_date")
    if not existing.isEmpty():
        new_rows = new_rows.exceptAll(existing.select(*new_rows.columns))
    first_id = target.next_id("songplays_id")
    target.note_next_id(first_id)
    target.load(new_rows, LoadMode.APPEND)
    appended = target.read_partitions(partitions).filter(
        col("songplays_id") >= first_id
    )
    target.note_next_id(appended.agg(F.max("songplays_id") + 1).first()[0] or first_id)


def merge_duplicate_rows(target: VersionedFolder) -> None:
    """Deduplicate a ``COUNTED_SONGPLAYS`` table, summing ``copies`` across identical rows."""
    existing = target.read()
    target.publish(
        existing.groupBy(*existing.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )
    )
