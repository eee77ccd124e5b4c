"""Queries that replay a data directory through a streaming job in several batches and return its final table."""

import math

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import inputs
from playmart.sources.archive import archived_path, restore_logs
from playmart.sources.raw_files import read_lines_stream
from playmart.sources.tables import read_table, read_staged_events, read_staged_songs
from playmart.star.facts import FACT_SOURCE_COLUMNS, warehouse_index
from playmart.streaming import loads, metrics
from playmart.streaming.replay import ReplaySource, replay
from playmart.workspace import new_folder_path


def stream_stage_logs(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stage log files as they are discovered in a source directory and return load statistics.

    One row per file, with its staged and rejected line counts, play count and timestamp range.
    """
    source_dir = restore_logs(spark, data_dir)
    num_files = (
        read_table(spark, data_dir, inputs.LOG_LINES)
        .select("file_path")
        .distinct()
        .count()
    )
    job = loads.LogStagingJob(spark, new_folder_path(spark, "stream"))
    job.start(
        read_lines_stream(
            spark, source_dir, files_per_batch=math.ceil(num_files / num_batches)
        )
    ).awaitTermination()
    return job.read(by=archived_path("file_path", spark, source_dir).alias("file_path"))


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact table from an event stream, dropping duplicates.

    Returns the full table: the rows of fact_songplays that have a timestamp. Plays without one are quarantined.
    """
    job = loads.SongplaysJob(
        spark,
        new_folder_path(spark, "stream"),
        warehouse_index(read_staged_songs(spark, data_dir)),
    )
    return replay(job, _events(spark, data_dir, "page", *FACT_SOURCE_COLUMNS))


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the users dimension from an event stream, without letting late events overwrite newer values.

    One row per user, taken from their latest play. last_ts is the timestamp of that play.
    """
    events = _events(
        spark,
        data_dir,
        "page",
        "ts",
        "userid",
        "firstname",
        "lastname",
        "gender",
        "level",
    )
    return replay(loads.UsersJob(spark, new_folder_path(spark, "stream")), events)


def stream_late_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a play stream to a catalog stream, allowing a song to arrive up to seven days after its play.

    One row per distinct play and matching song, or one row with a null song_id if no match arrived in time.
    """
    events = _events(
        spark, data_dir, "page", "ts", "userid", "sessionid", "artist", "song"
    )
    records = ReplaySource(
        read_staged_songs(spark, data_dir).select(
            "song_id", "title", "artist_name", "load_date"
        ),
        "load_date",
    )
    return replay(
        loads.LateSongMatchJob(spark, new_folder_path(spark, "stream")), events, records
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour and account type from a stream, routing late plays to a side output.

    A play delivered more than two days after its event date is counted only in late_plays.
    """
    events = _events(spark, data_dir, "page", *metrics.LATE_PLAYS.names)
    return replay(
        metrics.HourlyPlaysAggregator(spark, new_folder_path(spark, "stream")), events
    )


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed plays using a 30-minute inactivity gap.

    One row per user and session, including open sessions. Plays delivered over two days late go to a side output.
    """
    events = _events(spark, data_dir, "page", *metrics.LATE_PLAYS.names)
    return replay(
        metrics.PlaySessionizer(spark, new_folder_path(spark, "stream")), events
    )


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's streamed events for missing data, duplicates and invalid values.

    One row per log_date. Failures are recorded without stopping the stream.
    """
    events = _events(spark, data_dir, "sessionid", "iteminsession", "userid", "level")
    return replay(
        metrics.DailyQualityChecker(spark, new_folder_path(spark, "stream")), events
    )


def _events(spark: SparkSession, data_dir: str, *columns: str) -> ReplaySource:
    """Create a replay source from the given staged event columns plus ``log_date``."""
    return ReplaySource(
        read_staged_events(spark, data_dir).select(*sorted({*columns, "log_date"})),
        "log_date",
    )
