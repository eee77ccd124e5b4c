"""The hourly job: stage raw JSON, append to the fact table, then reload and validate the four dimensions.

The job is scheduler-agnostic. Restarting it with the same run time resumes that run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.concurrency import run_concurrently
from playmart.operators.screening import validate_rows
from playmart.plans.steps import Retries, StepLog
from playmart.quality.checks import Check, dimension_suite, run_suite
from playmart.schemas import Table, hourly
from playmart.schemas.hourly import ARTISTS, SONGS, STAGING_SONGS, TIME, USERS
from playmart.sinks import Database, LoadMode
from playmart.sources.raw_files import (
    Source,
    read_lines,
    read_small_files,
    resolve_source,
)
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

# Each run appends to these tables by writing its own partition. Rerunning a step overwrites only that partition.
STAGING_EVENTS = hourly.STAGING_EVENTS.partitioned(run_id="string")
EVENT_REJECTS = hourly.STAGING_EVENTS.rejects().partitioned(run_id="string")
SONGPLAYS = hourly.SONGPLAYS.partitioned(run_id="string")
PLAY_REJECTS = hourly.SONGPLAYS.rejects().partitioned(run_id="string")

DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, *DIMENSIONS)
QUARANTINES = (EVENT_REJECTS, STAGING_SONGS.rejects(), PLAY_REJECTS)


def run_hourly_job(
    spark: SparkSession,
    logs: Source,
    songs: Source,
    database_name: str,
    run_time: datetime,
    retries: Retries = Retries(),
    *,
    log_format: JsonFormat = RecordFormat.any_case,
    song_format: JsonFormat = RecordFormat.any_case,
    checks: Mapping[str, Sequence[Check]] | None = None,
) -> None:
    """Run or resume the load for ``run_time``.

    Each run appends every play in ``logs``, so successive runs need a source that resolves to only their own
    files. ``songs`` is the full song catalogue.

    ``checks`` maps table names to custom checks, whose SQL can reference the job's tables by name. Custom checks
    for a dimension replace its default checks.

    Raises:
        CheckFailed: If a table fails a check. The tables stay loaded and ``job_steps`` marks the run as failed.
    """
    run = HourlyRun(
        Database(spark, database_name),
        logs,
        songs,
        run_time,
        log_format,
        song_format,
        checks or {},
    )
    step_log = run.begin(retries)
    step_log.run(run.stage_events, run.stage_songs)
    step_log.run(run.append_songplays)
    step_log.run(
        run.reload_users, run.reload_songs, run.reload_artists, run.reload_time
    )
    step_log.run(run.check_dimensions)


@dataclass(frozen=True)
class HourlyRun:
    """The steps of a single run, which a scheduler can execute as separate tasks. Each step is idempotent."""

    database: Database
    logs: Source
    songs: Source
    run_time: datetime
    log_format: JsonFormat = RecordFormat.any_case
    song_format: JsonFormat = RecordFormat.any_case
    checks: Mapping[str, Sequence[Check]] = field(default_factory=dict)

    @property
    def run_id(self) -> str:
        """The run identifier used in partition values and the step log."""
        return f"{self.run_time:%Y%m%dT%H%M%S}"

    def begin(self, retries: Retries = Retries()) -> StepLog:
        """Create any missing tables and return the run's step log."""
        self.database.create(TABLES + QUARANTINES)
        return StepLog(self.database, self.run_id, retries)

    def stage_events(self) -> None:
        """Load this run's log files into its partition of the events staging table."""
        lines_df = read_lines(
            self.database.spark, resolve_source(self.logs, self.run_time)
        )
        record_format = self.log_format(hourly.STAGING_EVENTS)
        target = self.database[STAGING_EVENTS]
        rejects = self.database[EVENT_REJECTS]
        stage_into_tables(
            lines_df,
            record_format,
            target,
            rejects,
            LoadMode.RELOAD,
            {"run_id": self.run_id},
        )

    def stage_songs(self) -> None:
        """Overwrite the staged song catalogue. Appending it on every run would cause join fan-out."""
        lines_df = read_small_files(
            self.database.spark, resolve_source(self.songs, self.run_time)
        )
        target = self.database[STAGING_SONGS]
        rejects = self.database[STAGING_SONGS.rejects()]
        stage_into_tables(
            lines_df, self.song_format(STAGING_SONGS), target, rejects, LoadMode.RELOAD
        )

    def append_songplays(self) -> None:
        """Append this run's plays to the fact table, quarantining those missing a timestamp, user or session."""
        partition = {"run_id": self.run_id}
        events_df = (
            self.database[STAGING_EVENTS].read().filter(col("run_id") == self.run_id)
        )
        plays_df, rejected_df = validate_rows(
            filter_plays(events_df), play_rules(HOURLY_REQUIRED_COLUMNS)
        )

        def load_fact() -> None:
            fact_df = build_hourly_songplays(
                plays_df, hourly_index(self.database[STAGING_SONGS].read())
            )
            self.database[SONGPLAYS].load(
                fact_df, columns=hourly.SONGPLAYS.names, partition=partition
            )

        run_concurrently(
            self.database.spark,
            [
                load_fact,
                lambda: self.database[PLAY_REJECTS].load(
                    rejected_df, partition=partition
                ),
            ],
        )

    def reload_users(self) -> None:
        """Rebuild the users dimension from the staged events of all runs."""
        self._reload(USERS, dimensions.users(self.database[STAGING_EVENTS].read()))

    def reload_songs(self) -> None:
        """Rebuild the songs dimension from the staged catalogue."""
        self._reload(SONGS, dimensions.songs(self.database[STAGING_SONGS].read()))

    def reload_artists(self) -> None:
        """Rebuild the artists dimension from the staged catalogue."""
        self._reload(ARTISTS, dimensions.artists(self.database[STAGING_SONGS].read()))

    def reload_time(self) -> None:
        """Rebuild the time dimension from the fact table."""
        self._reload(TIME, dimensions.time(self.database[SONGPLAYS].read()))

    def check_dimensions(self) -> None:
        """Run the default dimension checks merged with any custom checks, raising ``CheckFailed`` on failure."""
        tables = {table.name: self.database[table].read() for table in TABLES}
        suite = dimension_suite(
            {table.name: (tables[table.name], table.names[0]) for table in DIMENSIONS}
        )
        run_suite(
            self.database.spark, {**suite, **self.checks}, strict=True, tables=tables
        )

    def _reload(self, table: Table, df: DataFrame) -> None:
        self.database[table].load(df, LoadMode.RELOAD, columns=table.names)
