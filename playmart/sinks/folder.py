"""A table stored as a directory of Parquet files."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playmart import filesystem
from playmart.filesystem import folder_registry
from playmart.operators.joins import union_all
from playmart.schemas import Table
from playmart.sinks.layout import sort_for_write
from playmart.sinks.replacement import Replacement, source_file, recover_replacements
from playmart.sinks.small_folders import read_folders, write_folders
from playmart.sinks.stored import (
    LoadMode,
    StoredTable,
    isolated_attempt_options,
    subfolder,
)
from playmart.sources.tables import create_literal_df
from playmart.workspace import new_folder_path

# Spark writes empty strings and nulls to the same partition directory, so use a sentinel for empty strings.
_EMPTY_STRING_PARTITION = "__EMPTY_TEXT__"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder(StoredTable):
    """A Parquet table at ``parent/NAME``. Reads return no rows until it is first loaded."""

    def __init__(self, spark: SparkSession, parent: str, table: Table):
        super().__init__(spark, table)
        self.path = f"{parent}/{table.name}"
        self._id_note = f"{self.path}/_next_id"

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Folder":
        """Open an existing table, inferring the schema from its files. Partition columns are typed as strings."""
        parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
        df = spark.read.parquet(path, mergeSchema=True)
        partition_columns = []
        while partition_paths := filesystem.matching_paths(
            spark, path + "/*=*" * (len(partition_columns) + 1)
        ):
            partition_columns.append(
                partition_paths[0].rpartition("/")[2].partition("=")[0]
            )
        return cls(
            spark,
            parent,
            Table(name, dict(df.dtypes)).partitioned(
                **dict.fromkeys(partition_columns, "string")
            ),
        )

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self, *extra_columns: Column) -> DataFrame:
        """Read the current rows plus any ``extra_columns``, which may reference the file ``_metadata`` column."""
        return self._read(
            lambda root: filesystem.matching_paths(self.spark, root), *extra_columns
        )

    def read_whole(self) -> DataFrame:
        """Read the same rows as ``read``, optimized for a full scan. Filters are not guaranteed to prune files.

        Executors list and read the partitions of a ``many_folders`` table, so no single node holds the full listing.
        """
        root = filesystem.qualify_path(self.spark, self.path)
        if (
            self.table.many_folders
            and filesystem.is_pyarrow_accessible(root)
            and not Replacement.committed(self.spark, root)
        ):
            return read_folders(self.spark, root, self.table).select(
                *self._stored_columns()
            )
        return self.read()

    def read_since(self, start_date: date) -> DataFrame:
        # Select partition paths explicitly, because Spark would list every file in the table before pruning.
        date_column = self.table.partition_by[0]

        def list_recent_partitions(root: str) -> list[str]:
            dir_names = filesystem.glob_names(
                self.spark, f"{root}/{date_column}=[0-9]*"
            )
            return [
                f"{root}/{name}"
                for name in dir_names
                if name >= f"{date_column}={start_date}"
            ]

        return self._read(list_recent_partitions)

    def read_partitions(self, partitions: Iterable[Mapping[str, object]]) -> DataFrame:
        glob_alternatives = ",".join(
            re.sub("[,}]", r"\\\g<0>", subfolder("", partition)[1:])
            for partition in partitions
        )
        return self._read(
            lambda root: (
                filesystem.matching_paths(self.spark, f"{root}/{{{glob_alternatives}}}")
                if glob_alternatives
                else []
            )
        )

    def replace_files(self, old_files: Sequence[str], rows: DataFrame) -> list[str]:
        """Atomically replace ``old_files`` with ``rows``. Return the obsolete paths from ``recover_replacements``."""
        replacement = Replacement.begin(self.spark, self.path)
        self._write_under(
            replacement.new_files, sort_for_write(rows, self.table), LoadMode.APPEND, {}
        )
        replacement.commit(old_files)
        return recover_replacements(self.spark, self.path)

    def next_id(self, column: str) -> int:
        cached_id = filesystem.read_marker(self.spark, self._id_note)
        return int(cached_id) if cached_id else super().next_id(column)

    def note_next_id(self, next_id: int | None) -> None:
        if next_id is not None or filesystem.exists(self.spark, self._id_note):
            filesystem.write_note(
                self.spark, self._id_note, "" if next_id is None else str(next_id)
            )

    def _read(
        self, select_paths: Callable[[str], list[str]], *extra_columns: Column
    ) -> DataFrame:
        """Read the paths that ``select_paths`` returns for each root directory, applying committed replacements."""
        replacements = Replacement.committed(self.spark, self.path)
        roots = [self.path, *(replacement.new_files for replacement in replacements)]
        replaced_files = [
            file for replacement in replacements for file in replacement.old_files
        ]
        scans = [
            self._scan(root, paths) for root in roots if (paths := select_paths(root))
        ]
        if not scans:
            scans = [
                create_literal_df(
                    self.spark,
                    [],
                    f"{self.table.ddl}, _metadata struct<file_path: string>",
                )
            ]
        filtered_scans = [
            scan.filter(~source_file().isin(replaced_files)) if replaced_files else scan
            for scan in scans
        ]
        return union_all(
            scan.select(*self._stored_columns(), *extra_columns)
            for scan in filtered_scans
        )

    def _scan(self, root: str, paths: Sequence[str]) -> DataFrame:
        # The explicit schema also prevents partition type inference: artist_id=007 stays a string.
        return (
            self.spark.read.schema(self.table.ddl)
            .option("basePath", root)
            .parquet(*paths)
        )

    def _stored_columns(self) -> list[Column | str]:
        decoded_columns = self._swapped_in_folders(_EMPTY_STRING_PARTITION, "")
        return [decoded_columns.get(name, name) for name in self.table.names]

    def _swapped_in_folders(self, old_value: str, new_value: str) -> dict[str, Column]:
        """Build expressions that replace a value in the string partition columns of a ``many_folders`` table."""
        partition_columns = self.table.partition_by if self.table.many_folders else ()
        string_columns = [
            name for name in partition_columns if self.table.columns[name] == "string"
        ]
        return {
            name: when(col(name) == old_value, new_value)
            .otherwise(col(name))
            .alias(name)
            for name in string_columns
        }

    def _write(
        self, rows: DataFrame, mode: LoadMode, partition: Mapping[str, object]
    ) -> None:
        if partition and mode is LoadMode.RELOAD:
            # Staged files from an interrupted replacement would otherwise restore the partition's old rows.
            recover_replacements(self.spark, self.path)
        if self.table.many_folders and self.table.within(partition).partition_by:
            self._write_many(rows, mode, partition)
        else:
            self._write_under(self.path, rows, mode, partition)

    def _write_many(
        self, rows: DataFrame, mode: LoadMode, partition: Mapping[str, object]
    ) -> None:
        """Have executors stage all partitions next to the table, then move the top-level directories into place."""
        staging_dir = filesystem.qualify_path(
            self.spark,
            new_folder_path(self.spark, "_loading", self.path.rpartition("/")[0]),
        )
        filesystem.make_folder(self.spark, staging_dir)
        try:
            if filesystem.is_pyarrow_accessible(staging_dir):
                write_folders(
                    self._as_filed(rows), staging_dir, self.table.within(partition)
                )
                self._write_under(
                    self.path,
                    rows.limit(0),
                    mode,
                    partition,
                    **_NO_SUCCESS_MARKER_OPTIONS,
                )
                filesystem.move_contents(
                    self.spark, staging_dir, subfolder(self.path, partition)
                )
                filesystem.write_bytes(
                    self.spark, f"{subfolder(self.path, partition)}/_SUCCESS", b""
                )
            else:
                self._write_under(self.path, rows, mode, partition)
        finally:
            folder_registry.remove(self.spark, staging_dir)

    def _as_filed(self, rows: DataFrame) -> DataFrame:
        encoded_columns = self._swapped_in_folders("", _EMPTY_STRING_PARTITION)
        return (
            rows.select(*(encoded_columns.get(name, name) for name in rows.columns))
            if encoded_columns
            else rows
        )

    def _write_under(
        self,
        root: str,
        rows: DataFrame,
        mode: LoadMode,
        partition: Mapping[str, object],
        **options: str,
    ) -> None:
        writer = (
            self._as_filed(rows)
            .write.mode(mode.value)
            .partitionBy(*self.table.within(partition).partition_by)
        )
        # Force static overwrite regardless of the session default: a reload must also drop partitions with no new rows.
        writer.options(
            partitionOverwriteMode="static", **isolated_attempt_options(), **options
        ).parquet(subfolder(root, partition))
