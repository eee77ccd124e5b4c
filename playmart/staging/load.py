"""Load raw lines into a staging table and its quarantine, reading and parsing each line only once."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playmart.filesystem import folder_registry
from playmart.schemas import Table
from playmart.sinks import Folder, LoadMode, StoredTable
from playmart.staging.records import RecordFormat, parse_records
from playmart.workspace import new_folder_path


class StagingFolder:
    """A staging table and its quarantine, stored as the partitions ``outcome=staged`` and ``outcome=rejected``.

    A single write populates both, so they are committed together and no caching is needed at any load size.
    ``load_columns`` gives the names and types of the partition columns identifying a load, such as ``run_date="date"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        layout: RecordFormat,
        **load_columns: str,
    ):
        self.layout = layout
        self._load_columns = list(load_columns)
        self._folder = Folder(
            spark,
            parent,
            _partition_by_outcome(layout.table).partitioned(**load_columns),
        )

    def load(
        self,
        lines_df: DataFrame,
        mode: LoadMode = LoadMode.APPEND,
        partition: Mapping[str, object] | None = None,
    ) -> None:
        """Write each (file_path, line) as either a typed row or a rejected record with a reason."""
        self._folder.load(
            _with_outcome(lines_df, self.layout), mode, partition=partition
        )

    def staged(self) -> DataFrame:
        """Return the typed rows with their ``file_path`` and load partition columns."""
        staged_df = self._folder.read().filter("outcome = 'staged'")
        return staged_df.select(
            *self.layout.table.names, "file_path", *self._load_columns
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined (file_path, record, reason) rows with their load partition columns."""
        rejected_df = self._folder.read().filter("outcome = 'rejected'")
        return rejected_df.select(
            *self.layout.table.rejects().names, *self._load_columns
        )


def stage_into_tables(
    lines_df: DataFrame,
    layout: RecordFormat,
    target: StoredTable,
    rejects: StoredTable,
    mode: LoadMode = LoadMode.APPEND,
    partition: Mapping[str, object] | None = None,
) -> None:
    """Load (file_path, line) rows into separate tables: ``target`` if valid, otherwise ``rejects`` with a reason.

    A single write partitions the rows by outcome in a hidden sibling folder, and the files are then moved into the
    tables. Nothing is cached or copied. ``partition`` applies to each table that has those partition columns.
    """
    spark, partition = lines_df.sparkSession, partition or {}
    temp_dir = new_folder_path(spark, "_incoming", target.path.rpartition("/")[0])
    temp_table = Folder(
        spark, temp_dir, _partition_by_outcome(target.table.within(partition))
    )
    try:
        temp_table.load(_with_outcome(lines_df, layout))
        for sink, outcome in ((target, "staged"), (rejects, "rejected")):
            partition_spec = {name: partition[name] for name in sink.table.partition_by}
            sink.adopt(f"{temp_table.path}/outcome={outcome}", mode, partition_spec)
    finally:
        folder_registry.remove(spark, temp_dir)


def _partition_by_outcome(table: Table) -> Table:
    """Return a table definition for both the valid and rejected rows of ``table``, partitioned by outcome."""
    unconstrained = replace(table, required=(), max_bytes={})
    return unconstrained.with_columns(**table.rejects().columns).partitioned(
        outcome="string"
    )


def _with_outcome(lines_df: DataFrame, layout: RecordFormat) -> DataFrame:
    return parse_records(lines_df, layout).withColumn(
        "outcome", expr("IF(reason IS NULL, 'staged', 'rejected')")
    )
