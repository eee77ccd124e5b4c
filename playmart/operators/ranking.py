"""Select the top-ranked rows in each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank`` column.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key shuffles only ``limit`` rows
    per map task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, which should have no ties."""
    return top_rows(df, keys, order_by, 1).drop("rank")


def greatest_row(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the lexicographic maximum of ``columns`` per key (nulls sort lowest), plus any extra ``aggregates``."""
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("_greatest"), *aggregates
    )
    return grouped_df.select(*keys, "_greatest.*", *grouped_df.columns[len(keys) + 1 :])
