"""Read and write Parquet tables that have about as many partitions as rows.

Spark's writer and reader add milliseconds of overhead per file, and commit and list all partitions on the driver. Here
partitions are distributed across tasks that use PyArrow for I/O. The layout matches Spark's, so any reader can use it.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart import filesystem
from playmart.concurrency import get_target_parallelism
from playmart.schemas import Table
from playmart.shipping import ship_package
from playmart.sinks.layout import file_sort_columns
from playmart.sinks.stored import parse_partition_value, subfolder
from playmart.sources.tables import create_literal_df

_ROWS_PER_BATCH = 2_000


def write_folders(rows: DataFrame, root: str, table: Table) -> None:
    """Write ``rows`` under a new qualified path, producing one file per task and partition of ``table``.

    Files stay hidden until fully written, and a retried task overwrites the output of its earlier attempts.
    """
    partition_columns = table.partition_by
    load_id = uuid.uuid4()
    data_columns = [name for name in table.names if name not in partition_columns]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), task_context = filesystem.for_tasks(root), TaskContext.get()
        file_name = f"part-{task_context.partitionId():05d}-{load_id}.snappy.parquet"
        for partition_values, slices in groupby(
            _runs(batches, partition_columns, data_columns), itemgetter(0)
        ):
            partition_dir, (_, first_batch) = subfolder(
                base_path, dict(zip(partition_columns, partition_values))
            ), next(slices)
            temp_path = f"{partition_dir}/.{file_name}.{task_context.taskAttemptId()}"
            fs.create_dir(partition_dir)
            with (
                fs.open_output_stream(
                    temp_path, compression=None, buffer_size=2**16
                ) as file,
                pq.ParquetWriter(
                    file, first_batch.schema, compression="snappy", store_schema=False
                ) as writer,
            ):
                writer.write_batch(first_batch)
                for _, batch in slices:
                    writer.write_batch(batch)
            fs.move(temp_path, f"{partition_dir}/{file_name}")
        yield from ()

    ship_package(rows.sparkSession)
    string_keyed_df = rows.withColumns(
        {name: col(name).cast("string") for name in partition_columns}
    )
    # Sort by hash first: in name order, all tasks would contend for the same parent directory at once.
    sorted_df = string_keyed_df.sortWithinPartitions(
        xxhash64(*partition_columns), *partition_columns, *file_sort_columns(table)
    )
    sorted_df.mapInArrow(write_batches, "nothing int").collect()


def read_folders(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read all rows of ``table`` under a qualified path. Tasks list each partition level and read the leaf files."""
    schema = StructType.fromDDL(
        table.within(dict.fromkeys(table.partition_by))
        .with_columns(_folder="string")
        .ddl
    )
    arrow_schema = to_arrow_schema(schema)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder, entries in _list_folders(root, batches):
            subfolders = [
                f"{folder}/{entry.base_name}" for entry in entries if not entry.is_file
            ]
            yield from pa.table(
                {"_folder": pa.array(subfolders, pa.string())}
            ).to_batches(_ROWS_PER_BATCH)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tables, row_folders = [], []
        for folder, batch in _read_file_batches(root, batches):
            buffered_tables.append(pa.Table.from_batches([batch]))
            row_folders += [folder] * len(batch)
            if len(row_folders) >= _ROWS_PER_BATCH:
                yield from _concat_batches(buffered_tables, row_folders, arrow_schema)
                buffered_tables, row_folders = [], []
        if buffered_tables:
            yield from _concat_batches(buffered_tables, row_folders, arrow_schema)

    ship_package(spark)
    folders_df = create_literal_df(spark, [("",)], "_folder string")
    for _ in table.partition_by:
        folders_df = folders_df.mapInArrow(
            list_subfolders, folders_df.schema
        ).repartition(get_target_parallelism(spark), "_folder")
    partition_values = {
        name: parse_partition_value(col("_folder"), name).cast(table.columns[name])
        for name in table.partition_by
    }
    return (
        folders_df.mapInArrow(read_files, schema)
        .withColumns(partition_values)
        .select(*table.names)
    )


def _runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], data_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever ``keys`` change, yielding the key values and ``data_columns`` of each slice."""
    for batch in batches:
        data_batch, offset = batch.select(data_columns), 0
        for key_values, group in groupby(
            zip(*(batch[key].to_pylist() for key in keys))
        ):
            length = sum(1 for _ in group)
            yield key_values, data_batch.slice(offset, length)
            offset += length


def _list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, list[FileInfo]]]:
    """Yield each ``_folder`` under ``root`` with its entries, excluding marker and temporary files."""
    fs, base_path = filesystem.for_tasks(root)
    for folder in (
        folder for batch in batches for folder in batch["_folder"].to_pylist()
    ):
        entries = fs.get_file_info(FileSelector(base_path + folder))
        yield folder, [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]


def _read_file_batches(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    fs, _ = filesystem.for_tasks(root)
    for folder, entries in _list_folders(root, batches):
        for entry in entries:
            with fs.open_input_file(entry.path) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _ROWS_PER_BATCH, use_threads=False
                ):
                    yield folder, batch


def _concat_batches(
    pieces: Sequence[pa.Table], row_folders: Sequence[str], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Combine rows from multiple files into one batch and add ``_folder``. Missing columns are filled with nulls."""
    combined = pa.concat_tables(
        [schema.empty_table().drop_columns("_folder"), *pieces],
        promote_options="permissive",
    )
    return (
        combined.append_column("_folder", [row_folders])
        .select(schema.names)
        .combine_chunks()
        .cast(schema)
        .to_batches()
    )
