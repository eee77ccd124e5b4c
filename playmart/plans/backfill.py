"""Stage event logs by run date, so that any date or date range can be reloaded."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playmart import filesystem
from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.schemas import inputs
from playmart.sinks import LoadMode
from playmart.sources.raw_files import Source, read_lines, resolve_source
from playmart.staging.load import StagingFolder
from playmart.staging.records import RecordFormat
from playmart.star.events import IS_PLAY

log = logging.getLogger(__name__)


def daily_staging(spark: SparkSession, output: str) -> StagingFolder:
    """Return the staging folder for events and rejects under ``output``, partitioned by ``run_date``."""
    return StagingFolder(
        spark, output, RecordFormat.any_case(inputs.EVENTS), run_date="date"
    )


def stage_date(spark: SparkSession, logs: Source, output: str, run_date: date) -> bool:
    """Overwrite the ``run_date`` partition from its log files. If there are none, write nothing and return False."""
    path = resolve_source(logs, run_date)
    if not filesystem.exists(spark, path):
        log.warning("No log files for %s at %s.", run_date, path)
        return False
    daily_staging(spark, output).load(
        read_lines(spark, path), LoadMode.RELOAD, {"run_date": run_date}
    )
    return True


def backfill(
    spark: SparkSession,
    logs: Source,
    output: str,
    start_date: date,
    end_date: date | None = None,
) -> list[date]:
    """Stage ``start_date``, or every date from it through ``end_date``, and return the dates that had no files.

    Each date writes to its own partition, so the dates run concurrently.
    """
    dates = clock.dates_between(start_date, end_date or start_date)
    results = run_concurrently(
        spark,
        [partial(stage_date, spark, logs, output, run_date) for run_date in dates],
    )
    return [
        run_date
        for run_date, has_files in zip(dates, results, strict=True)
        if not has_files
    ]


def summarize_staging_by_date(spark: SparkSession, output: str) -> DataFrame:
    """Count staged events, plays and distinct listeners by run date and event date."""
    return (
        daily_staging(spark, output)
        .staged()
        .groupBy("run_date", clock.utc_date("ts").alias("event_date"))
        .agg(
            expr("count(*) AS events"),
            expr(f"count_if({IS_PLAY}) AS plays"),
            expr(f"count(DISTINCT IF({IS_PLAY}, userid, NULL)) AS listeners"),
        )
    )
