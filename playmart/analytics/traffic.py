"""Traffic analytics: peak hours, calendar rollups and concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    least,
    rank,
    when,
)

from playmart.functions import clock
from playmart.operators.joins import union_all
from playmart.star.events import deduplicate_events, filter_plays

_GRAINS = {
    "all": (),
    "year": ("year",),
    "month": ("year", "month"),
    "day": ("year", "month", "day"),
    "weekday_hour": ("weekday", "hour"),
}
_CALENDAR_COLUMNS = ("year", "month", "day", "weekday", "hour")
_SECONDS_PER_HOUR = 3600


def rank_hours_by_listeners(events: DataFrame, level: str) -> DataFrame:
    """Rank the 24 UTC hours of the day by distinct listeners at the given account level."""
    plays = filter_plays(events, "ts", "userid").filter(col("level") == level)
    user_hours = plays.select(clock.hour_of_day("ts").alias("hour"), "userid")
    hour_spine = events.sparkSession.range(24, numPartitions=1).selectExpr(
        "int(id) AS hour"
    )
    counts = (
        union_all([user_hours, hour_spine])
        .groupBy("hour")
        .agg(count_distinct("userid").alias("listeners"))
    )
    return counts.withColumn("rank", rank().over(Window.orderBy(desc("listeners"))))


def build_calendar_rollup(events: DataFrame) -> DataFrame:
    """Count plays and listeners overall, by year, month and day, and by weekday and hour."""
    grain_conditions = {
        name: expr(
            " AND ".join(
                f"grouping({part}) = {int(part not in parts)}"
                for part in _CALENDAR_COLUMNS
            )
        )
        for name, parts in _GRAINS.items()
    }
    grain = coalesce(
        *(when(condition, name) for name, condition in grain_conditions.items())
    )
    return (
        deduplicate_events(filter_plays(events, "ts"), "ts", "userid")
        .groupBy(clock.slot("ts", clock.HOUR).alias("slot"), "userid")
        .count()
        .withColumn("time", clock.utc_time(col("slot") * clock.HOUR))
        .withColumns(clock.calendar_parts("time"))
        .groupingSets(list(_GRAINS.values()), *_CALENDAR_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("plays"),
            count_distinct("userid").alias("listeners"),
        )
        .select("grain", *_CALENDAR_COLUMNS, "plays", "listeners")
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """For each hour in which a play starts, return the peak concurrent plays and the first second at that peak.

    Uses a sweep line: each play adds +1 at its start and -1 at its end. The running sum is partitioned by hour (at
    most 3,600 rows each) and added to the carry-over from earlier hours. Only the carry-over, one row per hour of
    the data's time range, is computed in a single task.
    """
    plays = (
        filter_plays(events, "ts")
        .filter("length >= 1")
        .select("userid", "sessionid", "ts", "length")
    )
    # Clamp outlier lengths to the end of the last hour; later end times don't affect the result.
    max_end_second = plays.agg(
        (clock.slot(F.max("ts"), clock.HOUR) + 1) * _SECONDS_PER_HOUR
    ).scalar()
    per_second = (
        plays.distinct()
        .withColumn("first", clock.slot("ts", clock.SECOND))
        .withColumn(
            "after",
            col("first") + floor(least("length", max_end_second - col("first"))),
        )
        # The third row has a zero delta and only makes the hour's first second a candidate for the peak.
        .selectExpr(
            f"stack(3, first, 1, after, -1, first - pmod(first, {_SECONDS_PER_HOUR}), 0) AS (second, step)"
        )
        .groupBy("second")
        .agg(F.sum("step").alias("step"), expr("count_if(step = 1) AS started"))
        .withColumn("hour", clock.slot("second", _SECONDS_PER_HOUR))
        .withColumn(
            "rise", F.sum("step").over(Window.partitionBy("hour").orderBy("second"))
        )
    )
    per_hour = per_second.groupBy("hour").agg(
        F.sum("step").alias("step"),
        F.sum("started").alias("plays_started"),
        F.max("rise").alias("rise"),
        expr("min_by(second, struct(-rise, second)) AS second"),
    )
    carry_over = F.sum("step").over(Window.orderBy("hour")) - col("step")
    return per_hour.select(
        clock.utc_time(col("hour") * clock.HOUR).alias("hour_start"),
        "plays_started",
        (carry_over + col("rise")).alias("peak"),
        clock.utc_time(col("second") * clock.SECOND).alias("peak_time"),
    ).filter("plays_started > 0")
