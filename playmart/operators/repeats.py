"""Deduplicate rows with minimal shuffling. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from playmart.operators.hot_keys import split_hot_keys
from playmart.operators.joins import union_all


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes to shuffle in place of columns that are only needed for deduplication.

    Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    return [
        xxhash64(lit(seed), *columns, *map(isnull, columns)).alias(f"_half{seed}")
        for seed in (1, 2)
    ]


def distinct_rows(df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct().select(output_columns)``, shuffling only a fingerprint of the other columns."""
    other_columns = [name for name in df.columns if name not in output_columns]
    return (
        df.select(*output_columns, *fingerprint(other_columns))
        .distinct()
        .select(*output_columns)
    )


def unseen_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``stored_df``.

    A single aggregation replaces a distinct and an anti join, and partial aggregation deduplicates both sides
    before the shuffle.
    """
    return _distinct_incoming_only(
        _union_with_stored_flag(incoming_df, stored_df), incoming_df.columns
    )


def find_new_rows_by_key(
    incoming_df: DataFrame, stored_df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Return the same result as ``unseen_rows``, optimized for large inputs where rows sharing a ``key`` are similar.

    Repartitioning by ``key`` into ``num_partitions`` co-locates similar rows, so the shuffle compresses well. This
    requires an extra key count to detect skew: hot-key rows are partially aggregated, then shuffled by all columns.
    """
    regular_df, hot_df = split_hot_keys(
        _union_with_stored_flag(incoming_df, stored_df).withColumn(
            "_code", xxhash64(key)
        ),
        "_code",
    )
    dfs = [
        None if regular_df is None else regular_df.repartition(num_partitions, key),
        hot_df,
    ]
    return union_all(
        _distinct_incoming_only(df, incoming_df.columns) for df in dfs if df is not None
    )


def _union_with_stored_flag(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return incoming_df.withColumn("_stored", lit(False)).union(
        stored_df.select(*incoming_df.columns, lit(True))
    )


def _distinct_incoming_only(
    combined_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        combined_df.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )
