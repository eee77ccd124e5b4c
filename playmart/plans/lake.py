"""The lake job: transform raw JSON files into a star schema of five Parquet tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from playmart.concurrency import run_concurrently
from playmart.operators.screening import ValidationResult
from playmart.schemas import Table, inputs, lake
from playmart.sinks import Folder
from playmart.sources.raw_files import read_json_at_depth, read_lines
from playmart.staging.records import RecordFormat, parse_records, split_records
from playmart.star import dimensions
from playmart.star.events import IS_PLAY, filter_plays
from playmart.star.facts import build_lake_index, lake_songplays
from playmart.workspace import materialize

SONG_FOLDER_DEPTH = 3
PREVIEW_ROWS = 20

_UNUSED_EVENT_FIELDS = ("auth", "iteminsession", "method", "registration", "status")


@dataclass(frozen=True)
class TableProfile:
    """The row count and a preview of a lake table."""

    name: str
    row_count: int
    preview: list[Row]


def run_lake_job(
    spark: SparkSession,
    log_dir: str,
    song_dir: str,
    output_dir: str,
    partition_by_artist: bool = True,
) -> None:
    """Rebuild the songs, artists, users, time and songplays tables under ``output_dir``.

    Logs are read recursively, and songs from ``song_dir/*/*/*/*.json``. Records that aren't a single JSON object go
    to two reject directories alongside the tables. Each input is parsed once for all its outputs. Songs are
    partitioned by year and, with ``partition_by_artist``, by artist, which creates many small files for a large
    catalogue.
    """
    songs_table = lake.SONGS if partition_by_artist else lake.SONGS_BY_YEAR

    def write_table(table: Table, df: DataFrame) -> None:
        Folder(spark, output_dir, table).load(df)

    (events_df, rejected_events_df), (songs_df, rejected_songs_df) = run_concurrently(
        spark,
        [lambda: _parse_logs(spark, log_dir), lambda: _parse_songs(spark, song_dir)],
    )
    run_concurrently(
        spark,
        [
            lambda: write_table(
                lake.SONGPLAYS,
                lake_songplays(filter_plays(events_df), build_lake_index(songs_df)),
            ),
            lambda: write_table(songs_table, songs_df),
            lambda: write_table(lake.ARTISTS, dimensions.artists(songs_df)),
            lambda: write_table(lake.USERS, dimensions.users(events_df)),
            lambda: write_table(
                lake.TIME, dimensions.build_lake_time_dimension(events_df)
            ),
            lambda: write_table(inputs.EVENTS.rejects(), rejected_events_df),
            lambda: write_table(inputs.SONG_RECORDS.rejects(), rejected_songs_df),
        ],
    )


def inspect_lake(spark: SparkSession, output_dir: str) -> list[TableProfile]:
    """Read the five tables with their declared schemas and return a row count and preview for each.

    Raises:
        FileNotFoundError: If any table directories are missing. The message lists them.
    """
    folders = [Folder(spark, output_dir, table) for table in lake.TABLES]
    if missing_paths := [folder.path for folder in folders if not folder.exists()]:
        raise FileNotFoundError(f"The lake lacks {', '.join(missing_paths)}.")

    def profile_table(folder: Folder) -> TableProfile:
        df = folder.read_whole()
        return TableProfile(folder.table.name, df.count(), df.take(PREVIEW_ROWS))

    return run_concurrently(
        spark, [partial(profile_table, folder) for folder in folders]
    )


def _parse_logs(spark: SparkSession, log_dir: str) -> ValidationResult:
    parsed_df = parse_records(
        read_lines(spark, log_dir),
        RecordFormat.by_name(inputs.EVENTS, inputs.EVENT_FIELDS),
    )
    filtered_df = parsed_df.filter(f"{IS_PLAY} OR reason IS NOT NULL").drop(
        *_UNUSED_EVENT_FIELDS
    )
    return split_records(materialize(filtered_df, "plays"))


def _parse_songs(spark: SparkSession, song_dir: str) -> ValidationResult:
    lines_df = read_json_at_depth(spark, song_dir, SONG_FOLDER_DEPTH)
    return split_records(
        materialize(
            parse_records(lines_df, RecordFormat.by_name(inputs.SONG_RECORDS)),
            "records",
        )
    )
