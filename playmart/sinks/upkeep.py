"""Table maintenance that rewrites only the affected files: small-file compaction and row deletion.

Both operations are safe to interrupt and retry. Both return obsolete paths for the caller to delete, as described in
``replacement.recover_replacements``. Only file listings are collected to the driver, never data rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart import filesystem
from playmart.concurrency import run_concurrently
from playmart.operators.joins import lookup, materialize_lookup
from playmart.sinks.folder import Folder
from playmart.sinks.layout import sort_for_write
from playmart.sinks.replacement import Replacement, source_file, recover_replacements
from playmart.sinks.stored import subfolder

TARGET_FILE_BYTES = 128 * 2**20


class DataFile(NamedTuple):
    path: str
    size: int


def list_data_files(
    target: Folder, partitions: Iterable[Mapping[str, object]] | None = None
) -> dict[str, list[DataFile]]:
    """List active files by partition directory, optionally limited to ``partitions``. Recover replacements first."""
    spark = target.spark
    root = filesystem.qualify_path(target.spark, target.path)
    folders = (
        [root]
        if partitions is None
        else [subfolder(root, partition) for partition in partitions]
    )
    replaced_files = {
        file
        for replacement in Replacement.committed(spark, root)
        for file in replacement.old_files
    }
    files_by_partition = defaultdict(list)
    for file in _list_files(
        target, [folder for folder in folders if filesystem.exists(spark, folder)]
    ):
        if file.path not in replaced_files:
            files_by_partition[file.path.removeprefix(root).rpartition("/")[0]].append(
                file
            )
    return files_by_partition


def _list_files(target: Folder, folders: Sequence[str]) -> list[DataFile]:
    if not folders:
        return []
    files_df = target.spark.read.load(
        list(folders), "binaryFile", recursiveFileLookup=True
    )
    return [
        DataFile(*row)
        for row in files_df.select(source_file(), "length")
        .coalesce(len(folders))
        .collect()
    ]


def compact(
    target: Folder,
    partitions: Iterable[Mapping[str, object]] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    before_commit: Callable[[], None] = lambda: None,
) -> list[str]:
    """Compact the small files in each of ``partitions`` (default: all) into files of about ``file_bytes``.

    Afterwards, at most one file per partition is under half that size. Larger files and other partitions are untouched.
    ``before_commit`` runs after a partition's compacted files are staged; if it raises, they are not committed.
    """
    file_schema = target.table.within(dict.fromkeys(target.table.partition_by))

    def compact_partition(partition_dir: str, files: list[DataFile]) -> None:
        # Compacted files are smaller than their combined inputs, so another pass may be needed.
        num_output_files = max(sum(file.size for file in files) // file_bytes, 1)
        df = target.spark.read.schema(file_schema.ddl).parquet(
            f"{target.path}{partition_dir}"
        )
        df = df.filter(source_file().isin([file.path for file in files]))
        if file_schema.sort_by and num_output_files > 1:
            df = df.repartitionByRange(
                num_output_files, *file_schema.sort_by, F.hash(*df.columns)
            )
        else:
            df = df.repartition(num_output_files)
        replacement = Replacement.begin(target.spark, target.path)
        sort_for_write(df, file_schema).write.option("maxRecordsPerFile", 0).parquet(
            f"{replacement.new_files}{partition_dir}"
        )
        before_commit()
        replacement.commit([file.path for file in files])

    partitions = None if partitions is None else list(partitions)
    while True:
        obsolete_paths = recover_replacements(target.spark, target.path)
        partition_files = list_data_files(target, partitions).items()
        small_files = {
            partition_dir: [file for file in files if 2 * file.size < file_bytes]
            for partition_dir, files in partition_files
        }
        compaction_jobs = [
            partial(compact_partition, partition_dir, files)
            for partition_dir, files in small_files.items()
            if len(files) > 1
        ]
        if not compaction_jobs:
            return obsolete_paths
        run_concurrently(target.spark, compaction_jobs)


def delete_rows(
    target: Folder, keys: DataFrame, key_of: Mapping[str, Column] | None = None
) -> list[str]:
    """Delete rows whose key appears in ``keys``, rewriting only the files that contain a match.

    ``key_of`` maps each column of ``keys`` to an expression over the target table, defaulting to the column of the
    same name. Null keys never match.
    """
    obsolete_paths = recover_replacements(target.spark, target.path)
    join_keys = {
        f"_key_{name}": col(name) if key_of is None else key_of[name]
        for name in keys.columns
    }
    delete_keys = materialize_lookup(keys.toDF(*join_keys).distinct())
    df = target.read(source_file().alias("_file")).withColumns(join_keys)
    affected_files = [
        row[0]
        for row in lookup(df, delete_keys, list(join_keys), "left_semi")
        .select("_file")
        .distinct()
        .collect()
    ]
    if not affected_files:
        return obsolete_paths
    retained_df = lookup(
        df.filter(col("_file").isin(affected_files)),
        delete_keys,
        list(join_keys),
        "left_anti",
    ).select(*target.table.names)
    return target.replace_files(affected_files, retained_df)
