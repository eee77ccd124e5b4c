"""Shared test data builders and assertion helpers."""

import json
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from playmart.registry import sql_definition
from playmart.schemas import Table, inputs
from playmart.sources.tables import create_literal_df

INPUT_TABLES = (
    inputs.LOG_LINES,
    inputs.SONG_FILES,
    inputs.LOG_PATHS,
    inputs.STAGING_EVENTS,
    inputs.STAGING_SONGS,
    inputs.PRIOR_SONGPLAYS,
    inputs.PRIOR_USERS,
    inputs.LOG_CORRECTIONS,
    inputs.ERASURE_REQUESTS,
)


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def make_event(**overrides) -> dict:
    """Build a complete play event for ``record()``'s song, with optional field overrides. The user is fictional."""
    return {
        "artist": "The Owls",
        "auth": "Logged In",
        "firstname": "Sam",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Example",
        "length": 200.25,
        "level": "free",
        "location": "Hilltown, AB",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.7e12,
        "sessionid": 1,
        "song": "Night",
        "status": 200,
        "ts": to_epoch_millis("2024-12-01T10:00:00"),
        "useragent": "Player/1",
        "userid": 1,
        "log_date": date(2024, 12, 1),
        **overrides,
    }


def record(**overrides) -> dict:
    """Build a complete song record, with optional field overrides."""
    return {
        "song_id": "S1",
        "title": "Night",
        "duration": 200.25,
        "year": 1965,
        "num_songs": 1,
        "artist_id": "A1",
        "artist_latitude": None,
        "artist_longitude": None,
        "artist_location": None,
        "artist_name": "The Owls",
        "load_date": date(2024, 10, 1),
        **overrides,
    }


def make_log_line(**overrides) -> str:
    """Serialize ``make_event(...)`` as a JSON activity log line."""
    values = make_event(**overrides)
    return json.dumps({field: values[field.lower()] for field in inputs.EVENT_FIELDS})


def make_song_json(**overrides) -> str:
    """Serialize ``record(...)`` as the JSON content of a song file."""
    values = record(**overrides)
    return json.dumps({field: values[field] for field in inputs.SONG_FIELDS})


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return create_literal_df(
        spark, ([row.get(name) for name in table.columns] for row in rows), table.ddl
    )


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, inputs.STAGING_EVENTS, rows)


def records(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, inputs.STAGING_SONGS, rows)


def write_files(base_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write lines to files at relative paths under ``base_dir``."""
    for relative_path, lines in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(base_dir)


def get_parquet_file_mtimes(base_dir: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``base_dir`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(base_dir).removeprefix("file:")).rglob("*.parquet")
    }


def create_session(
    spark: SparkSession, conf_overrides: Mapping[str, object]
) -> SparkSession:
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that Spark tasks read from files or caches during an action."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics Spark recorded for its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_metrics = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, Spark immediately evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage_metrics.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    return stage_metrics


def normalize_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first. The sort key rounds floats to ignore floating-point noise."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting ``columns`` when given a DataFrame."""
    table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )
    return normalize_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that the result's column names, types and rows match the SQL definition of ``query_name``."""
    actual = result_df.toArrow()
    expected = run_sql(sql_definition(query_name), data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        collect_sorted_rows(actual), collect_sorted_rows(expected), f"on {data_dir}"
    )


def assert_same_rows(
    actual: Iterable[Iterable], expected: Iterable[Iterable], message: str = ""
) -> None:
    """Assert that both inputs contain the same rows, in any order and within floating-point tolerance."""
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    assert len(actual) == len(expected), message
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, message
