"""Read raw JSON files as (file_path, line) rows.

Files are read as text and parsed later by ``playmart.staging.records``. Spark's JSON reader would
drop blank lines, explode arrays into multiple rows and reject quoted numbers.

Spark's readers also skip empty files and names that start with ``_`` or ``.``, but a load must account for every
file. The batch readers here therefore skip only ``MARKER_PATTERN`` matches and use PyArrow for files Spark ignores.
"""

import io
import re
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, regexp_replace, split

from playmart import filesystem
from playmart.concurrency import get_target_parallelism
from playmart.shipping import ship_package

LINES_SCHEMA = "file_path string, line string"

# Non-data files created by writers: success markers, checksums, metadata logs and temporary files.
MARKER_PATTERN = re.compile(
    r"/(_SUCCESS|_(started|committed)_\d+|\.[^/]*\.crc|[^/]*\._COPYING_|_temporary|_spark_metadata)(/|\Z)"
)

# A path or glob with optional {run:FORMAT} placeholders for the run date or time, or a function mapping it to a path.
Source = str | Callable[[date], str]

# By default, a file stream skips new files whose modification time is over a week older than the latest file's.
UNLIMITED_FILE_AGE = "36500d"

_LINE_COLUMNS = ("_metadata.file_path AS file_path", "value AS line")
# Matches exactly the names that Spark skips when listing an input folder.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_(?![^/]*=|(common_)?metadata[^/]*/))")
# A file or folder entry: "root" is the qualified input path and "rest" is the entry's path relative to it.
_ENTRY_SCHEMA = pa.schema(
    {"root": pa.string(), "rest": pa.string(), "is_file": pa.bool_()}
)


def resolve_source(source: Source, run_date: date) -> str:
    """Resolve ``source`` to the input path or glob for ``run_date``."""
    return (
        source(run_date)
        if callable(source)
        else re.sub(r"\{run:([^{}]+)\}", lambda m: run_date.strftime(m[1]), source)
    )


def daily_logs(log_folder: str) -> Source:
    """Return the source template for logs stored as ``YYYY/MM/YYYY-MM-DD-events...``."""
    return log_folder + "/{run:%Y/%m/%Y-%m-%d}-events*"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all files under a path or glob."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        *_LINE_COLUMNS
    )
    files = (
        entry
        for root in _expand_glob(spark, path)
        for entry in _list_entries(root, recursive=True)
    )
    hidden = [
        file
        for file in files
        if _HIDDEN_PATH_PATTERN.search(
            file["rest"] or f"/{file['root'].rpartition('/')[2]}"
        )
    ]
    return (
        lines_df.union(
            _entries_to_df(spark, hidden).mapInArrow(_read_line_batches, LINES_SCHEMA)
        )
        if hidden
        else lines_df
    )


def read_small_files(
    spark: SparkSession, path: str, path_pattern: str = ""
) -> DataFrame:
    """Read records from many small files, such as the song files, with the same schema as ``read_lines``.

    Records may span lines: a line starting with an opening brace begins a new one. An empty file yields one empty
    record, and compressed files are decompressed. ``path_pattern`` is a regex filter on paths relative to ``path``.

    Listing and reading run on the executors, so no single machine has to hold the full file list.
    """

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_children(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["is_file"])
                for folder in (
                    entry for entry in batch.to_pylist() if not entry["is_file"]
                ):
                    yield pa.RecordBatch.from_pylist(
                        _list_entries(folder, recursive), _ENTRY_SCHEMA
                    )

        return entries_df.mapInArrow(list_children, entries_df.schema).repartition(
            get_target_parallelism(spark), "root", "rest"
        )

    top_level_df = _entries_to_df(
        spark,
        [
            entry
            for root in _expand_glob(spark, path)
            for entry in _list_entries(root, recursive=False)
        ],
    )
    files_df = expand_folders(
        expand_folders(top_level_df, recursive=False), recursive=True
    ).filter(col("rest").rlike(path_pattern))
    records = split(
        regexp_replace(col("content").cast("string"), r"\r?\n\z", ""), r"\r?\n(?=\{)"
    )
    contents_df = files_df.mapInArrow(
        _read_whole_files, "file_path string, content binary"
    )
    return contents_df.select("file_path", explode(records).alias("line"))


def read_json_at_depth(spark: SparkSession, folder: str, depth: int) -> DataFrame:
    """Read records from the small ``.json`` files nested exactly ``depth`` folders below ``folder``."""
    return read_small_files(spark, folder, rf"^(/[^/]+){{{depth}}}/[^/]*\.json\z")


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files that arrive at any depth under ``folder``.

    Files whose names start with ``_`` or ``.`` are treated as in-progress writes and are only read once renamed.
    """
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def _expand_glob(spark: SparkSession, pattern: str) -> list[dict]:
    """Return the entries that match a path or glob."""
    roots = {
        root: filesystem.for_tasks(root)
        for root in filesystem.matching_paths(spark, pattern)
    }
    if not roots:
        raise FileNotFoundError(f"Nothing matches {pattern}.")
    return [
        {"root": root, "rest": "", "is_file": fs.get_file_info(path).is_file}
        for root, (fs, path) in roots.items()
    ]


def _list_entries(entry: dict, recursive: bool) -> list[dict]:
    """List a single file, a folder's direct children or, if ``recursive``, all its files. Markers are excluded."""
    root = entry["root"]
    if entry["is_file"]:
        return [] if MARKER_PATTERN.search(f"/{root.rpartition('/')[2]}") else [entry]
    fs, base_path = filesystem.for_tasks(root)
    return [
        {"root": root, "rest": rel_path, "is_file": info.is_file}
        for info in fs.get_file_info(
            FileSelector(base_path + entry["rest"], recursive=recursive)
        )
        if (info.is_file or not recursive)
        and not MARKER_PATTERN.search(rel_path := info.path.removeprefix(base_path))
    ]


def _entries_to_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    ship_package(spark)
    return spark.createDataFrame(pa.Table.from_pylist(entries, _ENTRY_SCHEMA))


def _open(entry: dict, compression: str | None = "detect") -> pa.NativeFile:
    fs, base_path = filesystem.for_tasks(entry["root"])
    return fs.open_input_stream(base_path + entry["rest"], compression)


def _read_whole_files(
    batches: Iterator[pa.RecordBatch], at_once: int = 256
) -> Iterator[pa.RecordBatch]:
    def read_bytes(entry: dict, compression: str | None = "detect") -> bytes:
        try:
            with _open(entry, compression) as stream:
                return stream.read()
        except OSError:
            if compression is None:
                raise
            # Pass a corrupt compressed file through as raw bytes so it is quarantined downstream.
            return read_bytes(entry, None)

    for batch in batches:
        for offset in range(0, len(batch), at_once):
            entries = batch.slice(offset, at_once).to_pylist()
            paths = [entry["root"] + entry["rest"] for entry in entries]
            yield pa.record_batch(
                {"file_path": paths, "content": list(map(read_bytes, entries))}
            )


def _read_line_batches(
    batches: Iterator[pa.RecordBatch], bytes_at_once: int = 2**23
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with io.TextIOWrapper(_open(entry), "utf-8", "replace") as stream:
            while lines := [
                line.removesuffix("\n") for line in stream.readlines(bytes_at_once)
            ]:
                yield pa.record_batch(
                    {
                        "file_path": [entry["root"] + entry["rest"]] * len(lines),
                        "line": lines,
                    }
                )
