"""Skew-tolerant lead, lag, row number and running sum for groups that are too large for one task.

A standard window sorts each group in a single task, which a hot key (a shared account or stuck session id) can
overload. These operators split each group into buckets that are sorted independently. Only each bucket's boundary
rows, or its sum, go through a group-wide window.

``bucket`` must be non-null and non-decreasing along ``order_by``, and ``order_by`` must have no ties within a group.
If no existing column bounds the bucket size, use ``assign_range_buckets`` to add one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from playmart.concurrency import get_target_parallelism
from playmart.operators.hot_keys import split_hot_keys
from playmart.operators.joins import union_all
from playmart.workspace import materialize


def assign_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` into roughly equal buckets and materialize it with the bucket id in ``stretch``."""
    partitioned_df = df.repartitionByRange(
        4 * get_target_parallelism(df.sparkSession), *keys, *order_by
    )
    return materialize(
        partitioned_df.withColumn("stretch", spark_partition_id()), "stretches"
    )


def distinct_with_next(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``key`` and ``order_by``, with a ``next`` column as in ``with_next``.

    Only hot keys are bucketed. For all other keys, a single shuffle and sort both orders and deduplicates the rows.
    """
    regular_df, hot_df = split_hot_keys(df.select(key, *order_by), key)
    sort_key, dfs = struct(*order_by), []
    if regular_df is not None:
        lead_df = regular_df.withColumn(
            "next", lead(sort_key).over(Window.partitionBy(key).orderBy(*order_by))
        )
        dfs.append(lead_df.filter(~sort_key.eqNullSafe(col("next"))))
    if hot_df is not None:
        bucketed_df = assign_range_buckets(hot_df.distinct(), [key], order_by)
        dfs.append(
            with_next(bucketed_df, [key], order_by, col("stretch")).drop("stretch")
        )
    return union_all(dfs)


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``next``: a struct of the following row's ``order_by`` columns, or null for a group's last row."""
    return _with_neighbour(df, keys, order_by, bucket, "next", lead, lag)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order_by`` columns, or null for a group's first row."""
    return _with_neighbour(df, keys, order_by, bucket, "previous", lag, lead)


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``position``: the 1-based row number within each group. Keys must not be null."""
    return with_running_sum(df, keys, order_by, bucket, lit(1), "position")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the inclusive running sum of ``value`` per group. Keys and values must not be null."""
    df = df.withColumns({"_stretch": bucket, "_value": value})
    bucket_sums_df = df.groupBy(*keys, "_stretch").agg(F.sum("_value").alias("_sum"))
    offset = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_stretch")) - col(
        "_sum"
    )
    local_sum = F.sum("_value").over(
        Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    )
    joined_df = df.join(
        bucket_sums_df.select(*keys, "_stretch", offset.alias("_before")),
        [*keys, "_stretch"],
    )
    return joined_df.withColumn(output_column, col("_before") + local_sum).drop(
        "_stretch", "_value", "_before"
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    output_column: str,
    offset_fn: Callable[[Column | str], Column],
    reverse_fn: Callable[[Column | str], Column],
) -> DataFrame:
    sort_key = struct(*order_by)
    neighbour = col(output_column)
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    bucketed_df = df.withColumn("_stretch", bucket).withColumns(
        {
            output_column: offset_fn(sort_key).over(bucket_window),
            "_opposite": reverse_fn("_stretch").over(bucket_window),
        }
    )
    is_boundary = neighbour.isNull() | col("_opposite").isNull()
    boundary_df = bucketed_df.filter(is_boundary).withColumn(
        output_column, coalesce(neighbour, offset_fn(sort_key).over(group_window))
    )
    return (
        bucketed_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_stretch", "_opposite")
    )
