"""Joins and unions that tolerate key skew and heavily duplicated rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    map_entries,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from playmart.workspace import materialize

# Session config key for the maximum size in bytes of a broadcast lookup table; 0 disables these broadcasts.
BROADCAST_SETTING = "spark.playmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Memory footprint of an eight-byte key in a broadcast hash table.
KEY_BYTES = 48

_BYTES_PER_VALUE = 16
_REPEAT_BLOCK = 65_536
_MAX_PUSHDOWN_VALUES = 200


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Equi-join ``rows``, which may be skewed, to a ``table`` with the same join key names and types.

    ``how`` is an inner or left join of any kind, and ``also`` is an additional join condition.

    Spark broadcasts ``table`` if it is small at runtime, and otherwise splits the skewed partitions of
    ``rows``. Skew handling only applies to a join with its own shuffles, though, and a lookup table usually comes
    straight from an aggregation on the join keys. Joining on the keys' hash as well keeps the join from
    sharing its partitioning with upstream and downstream operators.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    condition = (F.hash(*key_aliases) == F.hash(*key_aliases.values())) & keys_match
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        condition if also is None else condition & also,
        how,
    )
    return joined.drop(*key_aliases.values())


def split_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` against a materialized ``table`` too large to broadcast, shuffling only rows with rare keys.

    The most frequent keys use a broadcast join with their subset of the table. The key hash only routes rows; both
    joins compare the actual keys. ``rows`` is scanned three times, so it should come from materialized columns.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    # Use half the limit to leave headroom for frequent keys with more or larger rows than average.
    budget_bytes = broadcast_limit(spark) // 2
    if not budget_bytes:
        return lookup(rows, table, keys, how)
    max_keys = budget_bytes // (
        KEY_BYTES + estimate_table_bytes(table) // max(table.count(), 1)
    )
    key_counts = materialize(
        rows.groupBy(key_hash.alias("_code"))
        .agg(F.count("*").alias("_uses"))
        .filter("_uses > 1"),
        "uses",
    )
    # Safe to collect: n rows can have only about sqrt(2n) distinct key frequencies.
    histogram = sorted(key_counts.groupBy("_uses").count().collect(), reverse=True)
    cutoffs = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= max_keys
    ]
    if not cutoffs:
        return lookup(rows, table, keys, how)
    frequent_hashes = broadcast(
        key_counts.filter(col("_uses") >= cutoffs[-1]).select("_code")
    )

    def filter_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(frequent_hashes, key_hash == col("_code"), join_type)

    broadcast_joined = lookup(
        filter_keys(rows, "left_semi"),
        materialize_lookup(filter_keys(table, "left_semi")),
        keys,
        how,
    )
    return broadcast_joined.union(
        lookup(
            filter_keys(rows, "left_anti"), filter_keys(table, "left_anti"), keys, how
        )
    )


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Spark cannot estimate the size of a join or aggregation up front, and would shuffle the large side of a lookup
    before finding out that it could broadcast. Larger tables use a shuffle join as usual.
    """
    return broadcast_if_small(materialize(table, "lookup"))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or cached table if it is within the broadcast limit."""
    return broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized or cached table is within the broadcast limit."""
    limit = broadcast_limit(table.sparkSession)
    return limit > 0 and estimate_table_bytes(table) <= limit


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size, including the contents of its strings, arrays and maps."""
    return (
        table.agg(F.sum(_estimate_value_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    overhead = lit(_BYTES_PER_VALUE).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            overhead,
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        return coalesce(
            aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
            ),
            overhead,
        )
    return (
        overhead + zeroifnull(octet_length(value))
        if isinstance(dtype, (StringType, BinaryType))
        else overhead
    )


def broadcast_limit(spark: SparkSession, default: int = DEFAULT_BROADCAST_BYTES) -> int:
    """Return the maximum broadcast size in bytes, or 0 if the session has broadcasts disabled."""
    is_enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return int(spark.conf.get(BROADCAST_SETTING, str(default))) if is_enabled else 0


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows of ``df`` whose ``key`` occurs in ``keys_df``, without shuffling ``df``.

    With few distinct keys, the filter is pushed down to the scan, which skips files and pages that lack them.
    """
    values = [
        row[0] for row in keys_df.select(key).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        df.filter(col(key).isin(values)) if len(values) <= _MAX_PUSHDOWN_VALUES else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def replicate_rows(rows: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``index_col``. A two-step explode keeps the arrays small."""
    return (
        rows.withColumn("_count", count.cast("bigint"))
        .filter("_count > 0")
        .withColumn(
            "_block", expr(f"explode(sequence(0, _count - 1, {_REPEAT_BLOCK}))")
        )
        .withColumn(
            index_col,
            expr(
                f"explode(sequence(_block, least(_block + {_REPEAT_BLOCK}, _count) - 1))"
            ),
        )
        .drop("_count", "_block")
    )
