"""Restore raw files archived in Parquet tables so that jobs can reload them."""

import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour, regexp_replace, translate, url_decode

from playmart import filesystem
from playmart.concurrency import run_concurrently, get_target_parallelism
from playmart.schemas import inputs
from playmart.shipping import ship_package
from playmart.sources.tables import read_table
from playmart.workspace import new_folder_path

LINES_PER_CHUNK = 100_000

# Escaped as ~XX in restored paths: special bytes, characters that would allow path traversal or hide a
# file from Spark, and the dot of an extension that would make Spark decompress plain text.
_UNSAFE_PATH_PATTERN = rb"[^A-Za-z0-9._/-]|(?:^|(?<=/))[._/]|/\Z|\.(?=(?:gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)\Z)"
_CHUNK_SEPARATOR = "~~"


def restore_lines(
    lines_df: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write (file_path, line_no, line) rows as text files under ``folder``.

    Files longer than ``lines_per_piece`` are split into chunks that can be written in parallel.
    """
    chunked_df = lines_df.withColumn(
        "piece", expr(f"greatest(line_no - 1, 0) div {lines_per_piece}")
    )
    partitioned_df = chunked_df.repartition(
        get_target_parallelism(lines_df.sparkSession), "file_path", "piece"
    )
    _write_files(partitioned_df.sortWithinPartitions("file_path", "line_no"), folder)


def restore_bodies(files_df: DataFrame, folder: str) -> None:
    """Write (file_path, body) rows as one-line text files under ``folder``."""
    partitioned_df = files_df.repartition(
        get_target_parallelism(files_df.sparkSession), "file_path"
    )
    _write_files(
        partitioned_df.selectExpr("file_path", "0 AS piece", "body AS line"), folder
    )


def restore_hourly_files(fact_df: DataFrame, folder: str) -> None:
    """Write fact rows as one Parquet file per hour, partitioned by year and month, to mimic hourly appends."""
    filesystem.make_folder(fact_df.sparkSession, folder)
    target = filesystem.qualify_path(fact_df.sparkSession, folder)
    ship_package(fact_df.sparkSession)

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (fs, root), day, first_batch = (
            filesystem.for_tasks(target),
            key[0].as_py(),
            next(batches),
        )
        partition_dir = f"{root}/year={day.year}/month={day.month}"
        temp_path = f"{partition_dir}/.{uuid.uuid4().hex}._COPYING_"
        fs.create_dir(partition_dir)
        with pq.ParquetWriter(temp_path, first_batch.schema, fs) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        fs.move(temp_path, f"{partition_dir}/{day}-{key[1].as_py():02d}.parquet")
        yield from ()

    hour_keys = [col("start_time").cast("date"), hour("start_time")]
    by_hour = fact_df.repartition(
        get_target_parallelism(fact_df.sparkSession), *hour_keys
    ).groupBy(*hour_keys)
    by_hour.applyInArrow(write_group, "done boolean").write.save(
        format="noop", mode="append"
    )


def archived_path(
    restored_path: Column | str, spark: SparkSession, folder: str
) -> Column:
    """Map the path of a restored file under ``folder`` back to its ``file_path`` in the archive."""
    depth = len(filesystem.qualify_path(spark, folder).split("/"))
    relative_path = regexp_replace(
        restored_path, rf"^(?:[^/]*/){{{depth}}}|{_CHUNK_SEPARATOR}\d+$", ""
    )
    return url_decode(translate(relative_path, "~", "%"))


def restore_logs(spark: SparkSession, data_dir: str) -> str:
    """Restore the activity logs in ``data_dir`` to a new working folder and return its path."""
    folder = new_folder_path(spark, "raw_logs")
    restore_lines(read_table(spark, data_dir, inputs.LOG_LINES), folder)
    return folder


def restore_songs(spark: SparkSession, data_dir: str) -> str:
    """Restore the song files in ``data_dir`` to a new working folder and return its path."""
    folder = new_folder_path(spark, "raw_songs")
    restore_bodies(read_table(spark, data_dir, inputs.SONG_FILES), folder)
    return folder


def restore_logs_and_songs(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the log and song files concurrently and return their folder paths."""
    return run_concurrently(
        spark,
        [lambda: restore_logs(spark, data_dir), lambda: restore_songs(spark, data_dir)],
    )


def _write_files(lines_df: DataFrame, folder: str) -> None:
    """Stream consecutive rows with the same (file_path, piece) to one file. Spark's writers cannot set file names."""
    filesystem.make_folder(lines_df.sparkSession, folder)
    target = filesystem.qualify_path(lines_df.sparkSession, folder)
    ship_package(lines_df.sparkSession)

    def iter_blocks(batches):
        for batch in batches:
            runs = pc.run_end_encode(batch["file"])
            lines = batch["line"].to_pylist()
            run_ends = runs.run_ends.to_pylist()
            for file_key, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield file_key, b"\n".join(lines[start:end]) + b"\n"

    def write_partition(batches):
        fs, root = filesystem.for_tasks(target)
        for file_key, blocks in groupby(
            iter_blocks(batches), key=lambda block: block[0]
        ):
            chunk_id, file_path = file_key.split(" ", 1)
            name = re.sub(
                _UNSAFE_PATH_PATTERN,
                lambda match: b"~%02X" % match[0][0],
                file_path.encode(),
            ).decode()
            path = (
                f"{root}/{name}"
                if name and chunk_id == "0"
                else f"{root}/{name}{_CHUNK_SEPARATOR}{chunk_id}"
            )
            parent = path.rpartition("/")[0]
            # Use a temporary file so the write is atomic, even if a task is retried or runs twice.
            temp_path = f"{parent}/.{uuid.uuid4().hex}._COPYING_"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in blocks:
                    stream.write(content)
            fs.move(temp_path, path)
        yield from ()

    keyed_df = lines_df.selectExpr(
        "piece || ' ' || file_path AS file", "binary(line) AS line"
    )
    keyed_df.mapInArrow(write_partition, "done boolean").write.save(
        format="noop", mode="append"
    )
