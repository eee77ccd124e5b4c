"""Row-level diff of two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    col_pairs: Sequence[tuple[Column | str, Column | str]],
) -> DataFrame:
    """Return the distinct rows whose counts differ between the tables, with counts ``left_rows`` and ``right_rows``.

    ``col_pairs`` lists the (left, right) columns or expressions to compare; the result uses the left names. The
    comparison is null-safe. Both sides are counted in one aggregation, so duplicates combine before the only shuffle.
    """
    left_cols, right_cols = zip(*col_pairs)
    projected = left.select(*left_cols)
    combined = projected.withColumn("_is_left", lit(True)).union(
        right.select(*right_cols, lit(False))
    )
    counts = count_if("_is_left").alias("left_rows"), count_if(~col("_is_left")).alias(
        "right_rows"
    )
    return (
        combined.groupBy(*projected.columns)
        .agg(*counts)
        .filter("left_rows != right_rows")
    )
