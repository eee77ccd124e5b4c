"""Versioned Parquet tables with atomic updates.

Spark cannot overwrite a directory it is reading, and an interrupted overwrite would lose data. Each update is therefore
written to a new ``version=N`` directory and committed by updating the ``_current`` marker. If that marker is missing or
incomplete, Spark's ``_SUCCESS`` file marks a version as committed. Concurrent writers to one table are not supported.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart import filesystem
from playmart.schemas import Table
from playmart.sinks.folder import Folder
from playmart.sinks.layout import apply_layout
from playmart.sinks.stored import conform_to_schema

NO_VERSION = -1


class VersionedFolder:
    """A table that stores each version as a full snapshot. Superseded versions can be expired at any time."""

    def __init__(self, spark: SparkSession, parent: str, table: Table):
        self.spark = spark
        self.table = table
        self.path = f"{parent}/{table.name}"
        self.history = Folder(spark, parent, table.partitioned(version="bigint"))

    def version(self) -> int:
        """Return the latest committed version number, or ``NO_VERSION``."""
        if marker_value := filesystem.read_marker(self.spark, f"{self.path}/_current"):
            return int(marker_value)
        dir_names = filesystem.glob_names(self.spark, f"{self.path}/version=*")
        for version in sorted(
            (int(name.removeprefix("version=")) for name in dir_names), reverse=True
        ):
            if filesystem.exists(self.spark, f"{self.path}/version={version}/_SUCCESS"):
                return version
        return NO_VERSION

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes don't affect the returned DataFrame."""
        return self.history.read_partitions([{"version": self.version()}]).drop(
            "version"
        )

    def read_all(self) -> DataFrame:
        """Read all committed versions, including the ``version`` column, for tables whose versions are incremental."""
        return self.history.read().filter(col("version") <= self.version())

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write the next version. Streaming jobs pass the batch ID as ``version``, so a replayed batch is a no-op."""
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        (
            apply_layout(conform_to_schema(df, self.table), self.table)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.table.partition_by)
            .parquet(f"{self.path}/version={version}")
        )
        filesystem.write_note(self.spark, f"{self.path}/_current", str(version))


class MergingFolder:
    """A merge-on-read table stored as a snapshot plus deltas, so write cost scales with the size of the change.

    ``merge`` reduces rows to their current state, such as the latest record per key. Once the deltas are as large as
    the snapshot, or too numerous, the next write compacts them into a new snapshot. Older versions can then be expired.
    """

    MAX_CHANGES = 200

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.table = table
        self._merge = merge
        self._copies = VersionedFolder(spark, parent, table)
        self._changes = VersionedFolder(
            spark, parent, replace(table, name=f"{table.name}_changes")
        )

    def version(self) -> int:
        """Return the latest committed version number, or ``NO_VERSION``."""
        return max(self._copies.version(), self._changes.version())

    def read(self) -> DataFrame:
        """Read the current rows, merging any pending deltas with the snapshot."""
        return (
            self._merge(self.read_unmerged()).select(*self.table.names)
            if self._pending()
            else self._copies.read()
        )

    def read_unmerged(self) -> DataFrame:
        """Read the snapshot and pending deltas, including superseded rows, so callers can filter before merging."""
        deltas_df = self._changes.history.read_partitions(
            {"version": version} for version in self._pending()
        )
        return self._copies.read().unionByName(deltas_df.drop("version"))

    def add(self, df: DataFrame, version: int) -> None:
        """Merge ``df`` into the table. Versions increase from 0, and replaying a committed version is a no-op."""
        if version <= self.version():
            return
        df = df.select(*self.table.names)
        snapshot_version = self._copies.version()
        within_delta_limit = version - snapshot_version <= self.MAX_CHANGES
        if within_delta_limit and self._size(
            self._changes, self._pending()
        ) < self._size(self._copies, [snapshot_version]):
            self._changes.publish(self._merge(df), version)
        else:
            self._copies.publish(
                self._merge(self.read_unmerged().unionByName(df)), version
            )

    def _pending(self) -> range:
        return range(self._copies.version() + 1, self._changes.version() + 1)

    def _size(self, table: VersionedFolder, versions: Iterable[int]) -> int:
        version_dirs = filesystem.matching_paths(
            self.spark, f"{table.path}/version={{{','.join(map(str, versions))}}}"
        )
        return sum(filesystem.size(self.spark, path) for path in version_dirs)


class SettlingFolder:
    """A table whose rows stay open to updates until they are finalized (``settled``).

    Each version appends newly finalized rows and replaces the open ones, so write cost scales with the number of open
    rows, not the table size. Only the ``settled=false`` partitions of superseded versions may be expired.
    """

    def __init__(self, spark: SparkSession, parent: str, table: Table):
        self.spark = spark
        self.table = table
        self._versions = VersionedFolder(
            spark, parent, table.partitioned(settled="boolean")
        )

    def version(self) -> int:
        """Return the latest committed version number, or ``NO_VERSION``."""
        return self._versions.version()

    def read(self) -> DataFrame:
        """Read all current rows, both finalized and open."""
        is_current = col("settled") | (col("version") == self.version())
        return self._versions.read_all().filter(is_current).select(*self.table.names)

    def read_open(self) -> DataFrame:
        """Read the open rows, which the next version will replace."""
        return self._versions.read().filter(~col("settled")).drop("settled")

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the open rows with ``df``, whose boolean ``settled`` column marks finalized rows."""
        self._versions.publish(df, version)
