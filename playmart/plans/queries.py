"""Run the jobs on the raw files archived in a data directory, writing outputs to the working directory."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem
from playmart.concurrency import run_concurrently
from playmart.functions.clock import dates_between
from playmart.plans import backfill, gated, hourly
from playmart.plans.lake import inspect_lake, run_lake_job
from playmart.plans.migration import migrate_to_lake
from playmart.plans.steps import Retries
from playmart.plans.warehouse import reset_warehouse, run_warehouse_job
from playmart.quality.checks import Check, CheckFailed, at_least_percent, single_value
from playmart.quality.reports import union_with_labels
from playmart.schemas import Table, inputs, lake, warehouse
from playmart.schemas.table import DAY_COLUMNS
from playmart.sinks import Database, Folder, LoadMode
from playmart.sources.archive import restore_logs, restore_logs_and_songs
from playmart.sources.raw_files import daily_logs
from playmart.sources.tables import (
    create_literal_df,
    read_table,
    read_staged_events,
    read_staged_songs,
)
from playmart.staging.records import RecordFormat, path_list
from playmart.workspace import new_folder_path

RUN_TIME = datetime(2025, 1, 4)
NO_DELAY_RETRY_POLICY = Retries(delay_seconds=0)
DELIVERY_CHECKS = (
    Check(
        "has_data",
        "SELECT count(*) FROM new_songplays",
        True,
        lambda rows: single_value(rows) > 0,
    ),
    Check(
        "matched",
        "SELECT count_if(matched), count(*) FROM new_songplays",
        True,
        at_least_percent(percent=50),
    ),
    Check(
        "on_time",
        "SELECT count_if(date(start_time) = run_date), count(*) FROM new_songplays",
        True,
        at_least_percent(percent=95),
    ),
)


def lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake's five Parquet tables from the raw logs and song files, and return the fact table.

    Each play yields one row per song record matching its title, artist name and exact duration, or one row with null
    ids if unmatched. Duplicate plays are preserved. songplays_id is unique but not consecutive.
    """
    return Folder(spark, _build_lake(spark, data_dir), lake.SONGPLAYS).read()


def lake_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, read its tables back, and report each table's row count and preview size.

    Returns one row per lake table. Previews are limited to twenty rows.
    """
    profiles = inspect_lake(spark, _build_lake(spark, data_dir))
    report = [
        (profile.name, profile.row_count, len(profile.preview)) for profile in profiles
    ]
    return create_literal_df(
        spark, report, "table_name string, row_count bigint, preview_rows int"
    )


def warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the raw logs and song files, and return the fact table with its surrogate keys.

    Fact rows are distinct, matched on title and artist name, and assigned consecutive ids from 0. Plays and song
    records missing a required value are quarantined.
    """
    log_dir, song_dir = restore_logs_and_songs(spark, data_dir)
    database = Database.scratch(spark, "warehouse")
    run_warehouse_job(
        spark,
        log_dir,
        read_table(spark, data_dir, inputs.LOG_PATHS),
        song_dir,
        database.name,
    )
    return database[warehouse.SONGPLAYS].read()


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging tables, reset the warehouse, and report each table's columns and before/after row counts.

    Returns one row for each of the seven tables, showing that a reset preserves the declared schemas and removes all
    rows. The two partition columns of the fact and time tables are omitted.
    """
    database = Database.scratch(spark, "warehouse")
    reset_warehouse(spark, database.name)
    run_concurrently(
        spark,
        [
            lambda: database[warehouse.STAGING_EVENTS].load(
                read_staged_events(spark, data_dir), LoadMode.APPEND
            ),
            lambda: database[warehouse.STAGING_SONGS].load(
                read_staged_songs(spark, data_dir), LoadMode.APPEND
            ),
        ],
    )
    counts_before = dict(_row_counts(database, warehouse.TABLES).collect())
    reset_warehouse(spark, database.name)
    counts_after = dict(_row_counts(database, warehouse.TABLES).collect())
    table_dfs = {
        table.name: spark.table(database[table].full_name).drop(*DAY_COLUMNS)
        for table in warehouse.TABLES
    }
    report = [
        (name, ",".join(df.columns), counts_before[name], counts_after[name])
        for name, df in table_dfs.items()
    ]
    return create_literal_df(
        spark,
        report,
        "table_name string, column_names string, rows_before bigint, rows_after bigint",
    )


def hourly_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the hourly job once on empty tables and return the fact table, even if a check fails.

    Each play yields one row per staged song matching its title, artist name and duration in whole seconds, or one row
    with null ids if unmatched. Plays missing a timestamp, user or session are quarantined.
    """
    log_dir, song_dir = restore_logs_and_songs(spark, data_dir)
    database = Database.scratch(spark, "hourly")
    with suppress(CheckFailed):
        hourly.run_hourly_job(
            spark, log_dir, song_dir, database.name, run_time, NO_DELAY_RETRY_POLICY
        )
    return database[hourly.SONGPLAYS].read().drop("run_id")


def hourly_job_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a crash between writing the fact table and logging that step, then resume the run and count rows.

    Returns one row per job table. The counts match those of an uninterrupted run.
    """
    log_dir, song_dir = restore_logs_and_songs(spark, data_dir)
    database = Database.scratch(spark, "hourly")
    interrupted_run = hourly.HourlyRun(database, log_dir, song_dir, run_time)
    interrupted_run.begin(NO_DELAY_RETRY_POLICY).run(
        interrupted_run.stage_events, interrupted_run.stage_songs
    )
    interrupted_run.append_songplays()
    with suppress(CheckFailed):
        hourly.run_hourly_job(
            spark, log_dir, song_dir, database.name, run_time, NO_DELAY_RETRY_POLICY
        )
    return _row_counts(database, hourly.TABLES)


def daily_backfill_job(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 27),
    end_date: date = date(2025, 1, 3),
    rerun_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Backfill a range of run dates, rerun one of them, and return staged counts by run date and event date.

    Late-arriving events stay under the run date that ingested them. Dates without files are logged and yield no rows.
    """
    log_source = daily_logs(f"{restore_logs(spark, data_dir)}/log_data")
    output_dir = new_folder_path(spark, "backfill")
    backfill.backfill(spark, log_source, output_dir, start_date, end_date)
    backfill.backfill(spark, log_source, output_dir, rerun_date)
    return backfill.summarize_staging_by_date(spark, output_dir)


def checked_publish_job(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 27),
    end_date: date = date(2025, 1, 3),
) -> DataFrame:
    """Load each daily batch, publishing its fact rows only if the row count, match rate and timeliness checks pass.

    Returns one row per run date and check, with the observed value, the status (passed, failed, or skipped after an
    earlier failure) and the number of fact rows published by the run.
    """
    log_dir, song_dir = restore_logs_and_songs(spark, data_dir)
    database = Database.scratch(spark, "gated")
    gated.run_gated_job(
        spark,
        dates_between(start_date, end_date),
        daily_logs(f"{log_dir}/log_data"),
        song_dir,
        database.name,
        DELIVERY_CHECKS,
        log_format=path_list(read_table(spark, data_dir, inputs.LOG_PATHS)),
        song_format=RecordFormat.as_logged,
        fresh=True,
    )
    published_counts_df = database[gated.SONGPLAYS].read().groupBy("run_date").count()
    results_df = (
        database[gated.RUN_CHECKS].read().join(published_counts_df, "run_date", "left")
    )
    return results_df.selectExpr(
        "run_date",
        "check_name",
        "observed",
        "status",
        "zeroifnull(count) AS published_rows",
    )


def warehouse_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored plays, users and songs to a new lake, verify all five tables, and return the fact table.

    Returns one row per source fact row, including duplicates, with a new unique songplays_id and a string start_time.
    """
    output_dir = new_folder_path(spark, "lake")
    fact_df, users_df = (
        read_table(spark, data_dir, table)
        for table in (inputs.PRIOR_SONGPLAYS, inputs.PRIOR_USERS)
    )
    migrate_to_lake(fact_df, users_df, read_staged_songs(spark, data_dir), output_dir)
    return Folder(spark, output_dir, lake.SONGPLAYS).read()


def _build_lake(spark: SparkSession, data_dir: str) -> str:
    log_dir, song_dir = restore_logs_and_songs(spark, data_dir)
    output_dir = new_folder_path(spark, "lake")
    filesystem.make_folder(spark, f"{song_dir}/song_data")
    run_lake_job(spark, log_dir, f"{song_dir}/song_data", output_dir)
    return output_dir


def _row_counts(database: Database, tables: Sequence[Table]) -> DataFrame:
    counts = {
        table.name: database[table].read().selectExpr("count(*) AS row_count")
        for table in tables
    }
    return union_with_labels("table_name", counts)
