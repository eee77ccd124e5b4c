"""Run playmart's jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from playmart.functions.clock import dates_between
from playmart.loads.erasure import ErasureTarget, erase_users, extract_user_id
from playmart.loads.from_sql import load_from_sql
from playmart.plans.backfill import backfill
from playmart.plans.gated import run_gated_job
from playmart.plans.hourly import run_hourly_job
from playmart.plans.lake import inspect_lake, run_lake_job
from playmart.plans.migration import migrate_to_lake
from playmart.plans.steps import Retries
from playmart.plans.warehouse import reset_warehouse, run_warehouse_job
from playmart.quality.checks import CheckFailed, read_checks
from playmart.registry import Query, named_queries
from playmart.schemas import inputs
from playmart.session import build_session
from playmart.sinks import Database, Folder, LoadMode
from playmart.sinks.upkeep import compact
from playmart.sources.raw_files import read_lines_stream
from playmart.sources.tables import read_table_stream
from playmart.staging.records import JsonFormat, RecordFormat, path_list, read_path_list
from playmart.star.facts import warehouse_index
from playmart.streaming.loads import (
    LateSongMatchJob,
    LogStagingJob,
    SongplaysJob,
    UsersJob,
)
from playmart.streaming.metrics import (
    DailyQualityChecker,
    HourlyPlaysAggregator,
    PlaySessionizer,
)

log = logging.getLogger(__name__)

_LOG_PATH_HELP = (
    "a path or glob of log files; {run:FORMAT} in it stands for the run's date or time"
)
_FORMATS = {"any-case": RecordFormat.any_case, "exact": RecordFormat.as_logged}
_SUMMARIES = {
    "users": UsersJob,
    "hourly-plays": HourlyPlaysAggregator,
    "spells": PlaySessionizer,
    "checks": DailyQualityChecker,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command using ``spark`` or a new session. Return 1 if a data quality check fails, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if options.command == "list":
        print(
            "\n".join(
                _format_query_help(name, query, options.long)
                for name, query in named_queries().items()
            )
        )
        return 0
    try:
        options.run(spark or build_session(options.master, dict(options.conf)), options)
    except CheckFailed as error:
        log.error("%s", error)
        return 1
    return 0


def _cmd_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the star schema as five Parquet tables."""
    run_lake_job(
        spark, options.logs, options.songs, options.output, options.artist_folders
    )


def _cmd_inspect_lake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the row count and a preview of each data lake table."""
    for profile in inspect_lake(spark, options.output):
        print(
            f"{profile.name} has {profile.row_count} rows.",
            *profile.preview,
            sep="\n  ",
        )


def _cmd_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the staging tables and the star schema in a database."""
    run_warehouse_job(
        spark,
        options.logs,
        read_path_list(spark, options.path_list),
        options.songs,
        options.database,
    )


def _cmd_reset_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the warehouse tables and recreate them empty."""
    reset_warehouse(spark, options.database)


def _cmd_hourly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run or resume one scheduled load."""
    retry_policy = Retries(options.retries, options.retry_delay)
    checks = read_checks(spark, options.checks) if options.checks else None
    job_args = (options.logs, options.songs, options.database)
    run_hourly_job(
        spark,
        *job_args,
        options.run_time,
        retry_policy,
        checks=checks,
        **_resolve_formats(spark, options),
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a range of run dates and publish fact rows for the dates that pass their data quality checks."""
    dates = dates_between(options.first, options.last or options.first)
    checks = [
        check
        for table_checks in read_checks(spark, options.checks).values()
        for check in table_checks
    ]
    job_args = (options.logs, options.songs, options.database)
    if unpublished_dates := run_gated_job(
        spark,
        dates,
        *job_args,
        checks,
        fresh=options.fresh,
        **_resolve_formats(spark, options),
    ):
        raise CheckFailed(f"Not published: {', '.join(map(str, unpublished_dates))}.")


def _cmd_migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate an existing fact table, its users and the song records to a data lake, and verify the result."""
    migrate_to_lake(
        *map(spark.read.parquet, (options.songplays, options.users, options.records)),
        options.output,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a catalog table from a SQL query."""
    mode = LoadMode.APPEND if options.append else LoadMode.RELOAD
    load_from_sql(
        Database(spark, options.database).existing(options.table),
        options.sql,
        options.columns,
        mode,
    )


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files of a Parquet table and print the obsolete paths in the order they must be deleted."""
    for path in compact(
        Folder.existing(spark, options.table), file_bytes=options.file_mib * 2**20
    ):
        print(path)


def _cmd_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase users from Parquet tables and print the obsolete paths in the order they must be deleted."""
    targets = []
    for path, column in options.table:
        folder = Folder.existing(spark, path)
        is_raw_json = folder.table.columns[column] == "string"
        targets.append(
            ErasureTarget(
                folder, extract_user_id(column) if is_raw_json else col(column)
            )
        )
    for path in erase_users(
        spark.read.parquet(options.requests).select("userid"), targets
    ):
        print(path)


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage the logs for a run date or date range."""
    backfill(spark, options.logs, options.output, options.first, options.last)


def _cmd_watch_logs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage log files as they arrive."""
    LogStagingJob(spark, options.output).start(
        read_lines_stream(spark, options.logs), every=options.every
    ).awaitTermination()


def _cmd_stream_songplays(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the songplays fact table from the event stream."""
    song_index = warehouse_index(
        spark.read.schema(inputs.SONG_RECORDS.ddl).parquet(options.records)
    )
    events = read_table_stream(spark, options.events, inputs.STAGING_EVENTS)
    SongplaysJob(spark, options.output, song_index).start(
        events, every=options.every
    ).awaitTermination()


def _cmd_stream_matches(spark: SparkSession, options: argparse.Namespace) -> None:
    """Match a stream of plays to a stream of song records."""
    events = read_table_stream(spark, options.events, inputs.STAGING_EVENTS)
    records = read_table_stream(spark, options.records, inputs.STAGING_SONGS)
    LateSongMatchJob(spark, options.output).start(
        events, records, every=options.every
    ).awaitTermination()


def _cmd_stream_summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update users, hourly counts, listening sessions or daily checks from the event stream."""
    events = read_table_stream(spark, options.events, inputs.STAGING_EVENTS)
    _SUMMARIES[options.summary](spark, options.output).start(
        events, every=options.every
    ).awaitTermination()


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    result = named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _format_query_help(name: str, query: Query, verbose: bool) -> str:
    summary, _, details = inspect.getdoc(query).partition("\n\n")
    return f"{name}\n{summary}\n{details}\n" if verbose else f"{name:26}{summary}"


def _resolve_formats(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, JsonFormat]:
    format_options = {
        "log_format": options.log_format,
        "song_format": options.song_format,
    }
    return {
        key: _FORMATS.get(value) or path_list(read_path_list(spark, value))
        for key, value in format_options.items()
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    logs_help = "the folder of log files"
    songs_help = "the folder of song files"
    db_help = "the target database"
    lake_parser = add_command(
        "lake", _cmd_lake, logs=logs_help, songs=songs_help, output="the lake's folder"
    )
    lake_parser.add_argument(
        "--artist-folders",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="for the songs",
    )
    add_command("inspect-lake", _cmd_inspect_lake, output="the lake's folder")
    add_command(
        "warehouse",
        _cmd_warehouse,
        logs=logs_help,
        path_list="the file of JSON paths",
        songs=songs_help,
        database=db_help,
    )
    add_command("reset-warehouse", _cmd_reset_warehouse, database=db_help)

    hourly_parser = add_command(
        "hourly", _cmd_hourly, logs=_LOG_PATH_HELP, songs=songs_help, database=db_help
    )
    hourly_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="the same time resumes a run",
    )
    hourly_parser.add_argument(
        "--retries",
        type=int,
        default=Retries.times,
        help="how often a failed step is tried again",
    )
    hourly_parser.add_argument(
        "--retry-delay", type=float, default=Retries.delay_seconds, metavar="SECONDS"
    )

    checks_help = 'a JSON file [{"table", "name", "query", "expected"}, ...]'
    hourly_parser.add_argument("--checks", help=checks_help)
    publish_parser = add_command(
        "publish",
        _publish,
        logs=_LOG_PATH_HELP,
        songs=songs_help,
        database=db_help,
        checks=checks_help,
    )
    publish_parser.add_argument(
        "--fresh", action="store_true", help="drop and create the job's tables first"
    )
    for job_parser in (hourly_parser, publish_parser):
        for option in ("--log-format", "--song-format"):
            job_parser.add_argument(
                option,
                default="any-case",
                help="any-case, exact, or a file of JSON paths",
            )
    for job_parser in (
        publish_parser,
        add_command(
            "backfill", _cmd_backfill, logs=_LOG_PATH_HELP, output="the staging folder"
        ),
    ):
        job_parser.add_argument(
            "--first",
            type=date.fromisoformat,
            required=True,
            help="the run date, or the first of them",
        )
        job_parser.add_argument(
            "--last", type=date.fromisoformat, help="the last run date"
        )

    records_help = "the Parquet folder of staged song records"
    migrate_options = {
        "songplays": "the stored fact",
        "users": "the stored users",
        "records": records_help,
    }
    add_command("migrate", _cmd_migrate, **migrate_options, output="the lake's folder")
    load_parser = add_command(
        "load", _load, database=db_help, table="the target table", sql="the query"
    )
    load_parser.add_argument(
        "--columns",
        nargs="+",
        help="the target's columns in the order of the query's; by default all",
    )
    load_parser.add_argument(
        "--append", action="store_true", help="keep the stored rows"
    )
    compact_parser = add_command("compact", _cmd_compact, table="the table's folder")
    compact_parser.add_argument(
        "--file-mib", type=int, default=128, help="the size to aim for"
    )
    erase_parser = add_command(
        "erase", _cmd_erase, requests="a Parquet table with a column userid"
    )
    table_help = "a table, and its column of user ids or of raw JSON"
    erase_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        required=True,
        metavar=("FOLDER", "COLUMN"),
        help=table_help,
    )

    stream_options = {
        "events": "the Parquet folder of staged events",
        "output": "the folder for results and progress",
    }
    stream_parsers = [
        add_command(
            "watch-logs", _cmd_watch_logs, logs=logs_help, output="the staging folder"
        ),
        add_command(
            "stream-songplays",
            _cmd_stream_songplays,
            records=records_help,
            **stream_options,
        ),
        add_command(
            "stream-matches",
            _cmd_stream_matches,
            records=records_help,
            **stream_options,
        ),
        summary_parser := add_command(
            "stream-summary", _cmd_stream_summary, **stream_options
        ),
    ]
    summary_parser.add_argument("summary", choices=_SUMMARIES)
    for stream_parser in stream_parsers:
        stream_parser.add_argument(
            "--every",
            help="an interval such as '1 minute'; without it, stop when all is processed",
        )

    query_parser = add_command("query", _cmd_query, data="the folder of input tables")
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    list_parser = subparsers.add_parser("list", help="List the named queries.")
    list_parser.add_argument(
        "--long", action="store_true", help="also say which rows each returns"
    )
    return parser
