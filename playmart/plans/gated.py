"""The gated job (write-audit-publish): stage each daily batch and publish its fact rows only if all checks pass."""

import logging
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, every, lit

from playmart import filesystem
from playmart.concurrency import run_concurrently
from playmart.operators.screening import validate_rows
from playmart.quality.checks import PASSED, Check, run_until_failure
from playmart.schemas import Table, hourly
from playmart.sinks import Database, LoadMode
from playmart.sources.raw_files import (
    LINES_SCHEMA,
    Source,
    read_lines,
    read_small_files,
    resolve_source,
)
from playmart.sources.tables import create_literal_df
from playmart.staging.load import stage_into_tables
from playmart.staging.records import JsonFormat, RecordFormat
from playmart.star import dimensions
from playmart.star.events import filter_plays
from playmart.star.facts import (
    HOURLY_REQUIRED_COLUMNS,
    hourly_index,
    build_hourly_songplays,
    play_rules,
)
from playmart.star.matching import SongIndex
from playmart.workspace import materialize

log = logging.getLogger(__name__)


def _partition_by_run_and_day(table: Table) -> Table:
    """Partition by ``run_date`` for idempotent publishing and by ``start_date`` for partition pruning."""
    return replace(table, sort_by=("start_time",)).partitioned(
        run_date="date", start_date="date"
    )


STAGING_EVENTS = hourly.STAGING_EVENTS.partitioned(run_date="date")
EVENT_REJECTS = hourly.STAGING_EVENTS.rejects().partitioned(run_date="date")
PLAY_REJECTS = hourly.SONGPLAYS.rejects().partitioned(run_date="date")
SONGPLAYS = _partition_by_run_and_day(hourly.SONGPLAYS)
TIME = _partition_by_run_and_day(hourly.TIME)
# A run's check results are written last. observed is the first value the check's query returned, if it is an integer.
RUN_CHECKS = Table(
    "run_checks",
    {
        "check_name": "string",
        "observed": "bigint",
        "status": "string",
        "message": "string",
    },
).partitioned(run_date="date")

TABLES = (STAGING_EVENTS, hourly.STAGING_SONGS, SONGPLAYS, TIME, RUN_CHECKS)
QUARANTINES = (EVENT_REJECTS, hourly.STAGING_SONGS.rejects(), PLAY_REJECTS)


def run_gated_job(
    spark: SparkSession,
    dates: Sequence[date],
    logs: Source,
    songs: str,
    database_name: str,
    checks: Sequence[Check],
    *,
    log_format: JsonFormat = RecordFormat.any_case,
    song_format: JsonFormat = RecordFormat.any_case,
    fresh: bool = False,
) -> list[date]:
    """Stage the song catalogue, process each date, and return the dates blocked by a failed check.

    Check queries read the run's fact rows from ``new_songplays``, which includes ``run_date`` and a ``matched`` flag
    for song matches. A run's checks stop at the first failure, which is recorded in ``run_checks`` and doesn't block
    later dates. A date without files is treated as an empty batch. Published dates are skipped, while blocked or
    interrupted dates are reprocessed. If ``fresh`` is set, the job's tables are dropped and recreated first.
    """
    database = Database(spark, database_name)
    (database.reset if fresh else database.create)(TABLES + QUARANTINES)
    catalog = database[hourly.STAGING_SONGS]
    song_rejects = database[hourly.STAGING_SONGS.rejects()]
    stage_into_tables(
        read_small_files(spark, songs),
        song_format(catalog.table),
        catalog,
        song_rejects,
        LoadMode.RELOAD,
    )
    runner = _GatedRunner(
        database,
        logs,
        log_format(hourly.STAGING_EVENTS),
        hourly_index(catalog.read()),
        checks,
    )

    history_df = database[RUN_CHECKS].read().filter(col("run_date").isin(list(dates)))
    passed_df = (
        history_df.groupBy("run_date")
        .agg(every(col("status") == PASSED).alias("passed"))
        .filter("passed")
    )
    pending_dates = sorted(set(dates) - {row.run_date for row in passed_df.collect()})
    published = run_concurrently(
        spark, [partial(runner.run, run_date) for run_date in pending_dates]
    )
    return [
        run_date
        for run_date, is_published in zip(pending_dates, published)
        if not is_published
    ]


@dataclass(frozen=True)
class _GatedRunner:
    """Processes individual run dates. Runs can be concurrent because each writes only its own partitions."""

    database: Database
    logs: Source
    layout: RecordFormat
    index: SongIndex
    checks: Sequence[Check]
    _adding_seconds: threading.Lock = field(default_factory=threading.Lock)

    def run(self, run_date: date) -> bool:
        """Stage a daily batch, check its fact rows in the working directory, and return whether they were published."""
        spark = self.database.spark
        path = resolve_source(self.logs, run_date)
        partition = {"run_date": run_date}
        lines_df = (
            read_lines(spark, path)
            if filesystem.exists(spark, path)
            else create_literal_df(spark, [], LINES_SCHEMA)
        )
        staging = self.database[STAGING_EVENTS]
        stage_into_tables(
            lines_df,
            self.layout,
            staging,
            self.database[EVENT_REJECTS],
            LoadMode.RELOAD,
            partition,
        )
        plays_df, rejected_df = validate_rows(
            filter_plays(staging.read_partitions([partition])),
            play_rules(HOURLY_REQUIRED_COLUMNS),
        )
        self.database[PLAY_REJECTS].load(rejected_df, partition=partition)
        fact_df = materialize(
            build_hourly_songplays(plays_df, self.index, "matched"), "new_songplays"
        )

        tables = {"new_songplays": fact_df.withColumn("run_date", lit(run_date))}
        results = run_until_failure(spark, self.checks, str(run_date), tables)
        passed = all(result.status == PASSED for result in results)
        if passed:
            self._publish(fact_df, run_date)
        result_rows = [
            (result.check.name, result.measure, result.status, result.message)
            for result in results
        ]
        results_df = create_literal_df(
            spark, result_rows, RUN_CHECKS.within(partition).ddl
        )
        self.database[RUN_CHECKS].load(results_df.coalesce(1), partition=partition)
        log.info("Run %s is %s.", run_date, "published" if passed else "held back")
        return passed

    def _publish(self, fact_df: DataFrame, run_date: date) -> None:
        """Write new timestamps to the time dimension before the fact rows, so readers never see orphaned plays."""
        start_date = col("start_time").cast("date")
        partition = {"run_date": run_date}
        is_affected_date = col("start_date").isin(
            fact_df.agg(collect_set(start_date)).first()[0]
        )
        with self._adding_seconds:
            existing_time_df = (
                self.database[TIME]
                .read()
                .filter(is_affected_date & (col("run_date") != run_date))
            )
            new_time_df = materialize(
                dimensions.time(fact_df).join(
                    existing_time_df, "start_time", "left_anti"
                ),
                "new_time",
            )
            self.database[TIME].load(
                new_time_df.withColumn("start_date", start_date), partition=partition
            )
        self.database[SONGPLAYS].load(
            fact_df.withColumn("start_date", start_date), partition=partition
        )
