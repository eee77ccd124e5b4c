"""Segment listeners by the time of day at which they listen."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playmart.functions import clock
from playmart.star.events import filter_plays
from playmart.workspace import materialize

# Six-hour intervals, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def day_part_shares(events: DataFrame) -> DataFrame:
    """Compute each user's share of plays in each day part."""
    plays = (
        filter_plays(events, "userid", "ts")
        .selectExpr("userid AS user_id", "ts")
        .distinct()
    )
    shares = [
        expr(f"count_if(hour div 6 = {index}) / count(*) AS {part}")
        for index, part in enumerate(DAY_PARTS)
    ]
    return (
        plays.withColumn("hour", clock.hour_of_day("ts"))
        .groupBy("user_id")
        .agg(*shares)
    )


def segment_listeners(events: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return each user's day part shares and k-means ``segment`` (0 to 3).

    The four centroids are initialized as one-hot vectors, one per day part. Unlike MLlib's random initialization,
    this keeps the meaning of segment numbers stable across runs, and the result is never worse than grouping
    users by their largest share. Iteration stops when no centroid moves by more than ``tolerance``.
    Convergence is guaranteed because every iteration that moves a centroid lowers the cost.
    """
    user_shares = materialize(day_part_shares(events), "day_parts")
    centroids = [
        [float(part == seed_part) for part in DAY_PARTS] for seed_part in DAY_PARTS
    ]
    while True:
        means = {
            row[0]: list(row[1:])
            for row in user_shares.groupBy(_nearest_segment(centroids))
            .avg(*DAY_PARTS)
            .collect()
        }
        previous, centroids = centroids, [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, previous, centroids)) <= tolerance:
            break
    return user_shares.withColumn("segment", _nearest_segment(centroids))


def _nearest_segment(centroids: Sequence[Sequence[float]]) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({part} - {share!r}D, 2)" for part, share in zip(DAY_PARTS, centroid)
        )

    candidates = (
        f"struct({build_distance_sql(centroid)} AS distance, {segment} AS segment)"
        for segment, centroid in enumerate(centroids)
    )
    return expr(f"least({', '.join(candidates)}).segment")
