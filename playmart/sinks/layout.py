"""Repartition and sort rows for a table's declared layout, without concentrating a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from playmart.concurrency import get_target_parallelism
from playmart.schemas import Table

ROWS_PER_WRITER = 5_000_000


def apply_layout(df: DataFrame, table: Table, first_id: int = 0) -> DataFrame:
    """Repartition and sort ``df`` to match the layout of ``table``.

    Low-cardinality partitioning, such as by month, needs no shuffle: logs arrive daily, so tasks span few partitions.
    """
    if table.range_by:
        df = repartition_by_range(df, table.range_by)
    elif table.many_folders:
        df = repartition_by_folder(df, table.partition_by)
    elif table.cluster_by:
        df = df.hint("rebalance", *table.partition_by, *table.cluster_by)
    if table.unique_id:
        # Assign IDs after the last shuffle; otherwise a recomputed map task could produce duplicate IDs.
        df = df.withColumn(table.unique_id, monotonically_increasing_id() + first_id)
    return sort_for_write(df, table)


def sort_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Sort rows within each Spark partition to match the file sort order of ``table``."""
    sort_columns = file_sort_columns(table)
    return (
        df.sortWithinPartitions(*table.partition_by, *sort_columns)
        if sort_columns
        else df
    )


def file_sort_columns(table: Table) -> tuple[str, ...]:
    """Return the columns that define the sort order within each file."""
    return (table.range_by, *table.sort_by) if table.range_by else table.sort_by


def repartition_by_range(df: DataFrame, column: str) -> DataFrame:
    """Range-partition by ``column``. Adjacent partitions overlap at most on their boundary value.

    The source partition ID is the tiebreaker: it splits hot keys and is stable across task retries.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(column, "_origin")
        .drop("_origin")
    )


def repartition_by_folder(
    df: DataFrame,
    partition_columns: Sequence[str],
    rows_per_writer: int = ROWS_PER_WRITER,
) -> DataFrame:
    """Distribute small table partitions across all tasks, one file each, and salt the few large ones.

    Rebalancing is size-based and would assign thousands of tiny partitions to one task. The collected list of
    skewed partitions holds at most one integer per ``rows_per_writer`` rows.
    """
    partition_hash = F.hash(*partition_columns)
    skewed_hashes = [
        row[0]
        for row in df.groupBy(partition_hash)
        .count()
        .filter(col("count") > rows_per_writer)
        .collect()
    ]
    salted_df = df.withColumn(
        "_salt", when(partition_hash.isin(skewed_hashes), spark_partition_id())
    )
    return salted_df.repartition(
        get_target_parallelism(df.sparkSession), *partition_columns, "_salt"
    ).drop("_salt")
