"""Merging of overlapping or nearby time intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from playmart.functions import clock


def merge_intervals(
    intervals: DataFrame, key: str, max_gap_ms: int, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's intervals (``started`` to ``ended``, in milliseconds) that are at most ``max_gap_ms`` apart.

    Intervals that start in the same time bucket of ``max_gap_ms`` always merge, so they are pre-aggregated before the
    shuffle. The window then sees at most one row per bucket, even for a hot key. ``extra_aggs`` are applied in
    both stages: each must keep its column's name and be safe to re-aggregate, like a sum or a maximum.
    """
    aggs = (
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        *extra_aggs,
    )
    buckets = intervals.groupBy(
        key, clock.slot("started", max_gap_ms).alias("_slot")
    ).agg(*aggs)
    window = Window.partitionBy(key).orderBy("_slot")
    gap_ms = col("started") - F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = buckets.withColumn("_opens", gap_ms > max_gap_ms).withColumn(
        "_span", count_if("_opens").over(window)
    )
    return numbered.groupBy(key, "_span").agg(*aggs).drop("_span")
