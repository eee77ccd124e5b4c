"""Staging loads and audits that run against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.joins import union_all
from playmart.schemas import Table, hourly, inputs, warehouse
from playmart.sinks import Folder, LoadMode
from playmart.sources.archive import restore_logs, restore_songs
from playmart.sources.raw_files import read_lines, read_small_files
from playmart.sources.tables import read_table, read_staged_events
from playmart.staging import audit
from playmart.staging.load import StagingFolder
from playmart.staging.records import RecordFormat
from playmart.staging.replay import LINE_KEY, CorrectableStaging
from playmart.workspace import new_folder_path

LOAD_ERRORS = Table(
    "load_errors", {**inputs.LOG_LINES.columns, "field": "string", "reason": "string"}
)


def stage_events_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log files into the events staging table using the stored JSONPath mapping.

    Returns one row per line that is a JSON object. Paths map to columns by position; missing or invalid values
    become null.
    """
    layout = RecordFormat.by_paths(
        warehouse.STAGING_EVENTS, read_table(spark, data_dir, inputs.LOG_PATHS)
    )
    return _stage_lines(read_lines(spark, restore_logs(spark, data_dir)), layout)


def stage_events_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log files using case-insensitive field matching, with lengths as whole numbers.

    Returns one row per line that is a JSON object. If field names differ only in case, the last value is used.
    """
    return _stage_lines(
        read_lines(spark, restore_logs(spark, data_dir)),
        RecordFormat.any_case(hourly.STAGING_EVENTS),
    )


def stage_songs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively load the song files by exact field name, quarantining records that are missing a required value.

    Returns one row per valid record. Songs that appear in multiple files are not deduplicated.
    """
    lines_df = read_small_files(spark, restore_songs(spark, data_dir))
    return _stage_lines(lines_df, RecordFormat.by_name(warehouse.STAGING_SONGS))


def stage_replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log, then replay quarantined lines from their corrections. The replay is idempotent.

    Returns one row per log line, with its outcome (staged, replayed or quarantined) and the applied correction's date.
    """
    staging = CorrectableStaging(
        spark,
        new_folder_path(spark, "staging"),
        RecordFormat.any_case(hourly.STAGING_EVENTS),
    )
    staging.load(read_table(spark, data_dir, inputs.LOG_LINES))
    for _ in range(2):
        staging.replay(read_table(spark, data_dir, inputs.LOG_CORRECTIONS))
    lines_df = union_all([staging.staged.read(), staging.quarantine.read()])
    return lines_df.selectExpr(
        *LINE_KEY,
        "nvl(origin, 'quarantined') AS outcome",
        "sent_date",
        *inputs.EVENTS.names
    )


def stage_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw log lines and fields that would fail a strict load, and store the errors with their source lines.

    Returns one row per error: a line that is not a JSON object, a number that is invalid for its column type, or a
    string over 256 bytes. Producers can locate each error by file_path and line_no.
    """
    layout = RecordFormat.by_name(inputs.EVENTS, inputs.EVENT_FIELDS)
    errors_table = Folder(spark, new_folder_path(spark, "staging"), LOAD_ERRORS)
    errors_table.load(
        audit.load_errors(read_table(spark, data_dir, inputs.LOG_LINES), layout)
    )
    return errors_table.read().drop("line")


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the raw logs and song files by frequency and JSON type.

    Returns one row per source and top-level field name. This exposes schema drift (new, renamed or retyped fields)
    before it causes nulls in staging.
    """
    songs_df = read_table(spark, data_dir, inputs.SONG_FILES).withColumnRenamed(
        "body", "line"
    )
    return audit.field_inventory(
        {"log": read_table(spark, data_dir, inputs.LOG_LINES), "song": songs_df}
    )


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and late-arriving events in each daily log delivery.

    Returns one row per log_date. An event is new on the day it is first delivered, and late if it predates that day.
    """
    return audit.delivery_report(read_staged_events(spark, data_dir))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events that never reached staging from gaps in each session's item numbers.

    Returns one row per contiguous range of missing numbers. Complete sessions produce no rows.
    """
    return audit.item_gaps(read_staged_events(spark, data_dir))


def _stage_lines(lines_df: DataFrame, layout: RecordFormat) -> DataFrame:
    target = StagingFolder(
        lines_df.sparkSession, new_folder_path(lines_df.sparkSession, "staging"), layout
    )
    target.load(lines_df, LoadMode.APPEND)
    return target.staged().drop("file_path")
