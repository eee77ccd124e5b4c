"""Subscription level history (SCD Type 2) and play counts for each free or paid period.

The users dimension keeps only the latest level, so periods are derived from the level recorded on each
event. If both levels are logged at the same timestamp, paid takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from playmart.functions import clock
from playmart.operators.joins import lookup, materialize_lookup, union_all
from playmart.operators.sequence import (
    assign_range_buckets,
    with_next,
    with_position,
    with_previous,
    with_running_sum,
)
from playmart.star.events import deduplicate_events, filter_not_null, filter_plays
from playmart.workspace import materialize

_USER_KEY = ["user_id"]


def build_level_history(events: DataFrame) -> DataFrame:
    """Return each user's contiguous free and paid periods, numbered by ``version``; ``valid_to`` is exclusive."""
    order_by = ["ts", "is_paid"]
    bucket = col("stretch")
    candidates = with_previous(
        assign_range_buckets(
            _find_level_change_candidates(events), _USER_KEY, order_by
        ),
        _USER_KEY,
        order_by,
        bucket,
    )
    changes = materialize(
        candidates.filter("NOT previous.is_paid <=> is_paid").drop("previous"),
        "level_changes",
    )
    return with_next(
        with_position(changes, _USER_KEY, ["ts"], bucket), _USER_KEY, ["ts"], bucket
    ).select(
        "user_id",
        col("position").cast("int").alias("version"),
        expr("IF(is_paid, 'paid', 'free') AS level"),
        clock.utc_time("ts").alias("valid_from"),
        clock.utc_time("next.ts").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def count_plays_per_period(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``plays`` and ``active_days``, by play start time, to the materialized output of ``build_level_history``.

    Joining on the user would compare each play of a shared account with all of its periods. Instead, plays and period
    starts are merged into one timeline, where the running count of starts gives each play's ``version``.
    """
    period_starts = periods.selectExpr("user_id", "valid_from AS time", "0L AS count")
    start_days = period_starts.selectExpr(
        "user_id", "date(time) AS day", "true AS has_start"
    ).distinct()
    # Exact play times matter only on days when one of the user's periods starts; aggregate the rest by day.
    play_counts = (
        deduplicate_events(filter_plays(events, "userid", "ts"), "userid", "ts")
        .select(
            col("userid").alias("user_id"),
            clock.utc_date("ts").alias("day"),
            clock.utc_time("ts").alias("time"),
        )
        .transform(lookup, materialize_lookup(start_days), ["user_id", "day"], "left")
        .groupBy("user_id", expr("IF(has_start, time, to_timestamp_ntz(day)) AS time"))
        .count()
    )
    order_by = ["time", "count"]
    is_start = expr("int(count = 0)")
    timeline = assign_range_buckets(
        union_all([play_counts, period_starts]), _USER_KEY, order_by
    )
    totals = (
        with_running_sum(
            timeline, _USER_KEY, order_by, col("stretch"), is_start, "version"
        )
        .groupBy("user_id", "version")
        .agg(
            F.sum("count").alias("plays"),
            expr("count(DISTINCT IF(count > 0, date(time), NULL)) AS active_days"),
        )
    )
    return periods.join(totals, ["user_id", "version"])


def _find_level_change_candidates(events: DataFrame) -> DataFrame:
    """Return (user_id, ts, is_paid) for every timestamp at which a user's level may change.

    Candidates are the first event of each single-level day, and every event of the rare days with both levels.
    """
    level_events = (
        filter_not_null(events, "userid", "ts")
        .filter("level IN ('free', 'paid')")
        .selectExpr("userid AS user_id", "ts", "level = 'paid' AS is_paid")
        .withColumn("day", clock.slot("ts", clock.DAY))
    )
    user_days = level_events.groupBy("user_id", "day").agg(
        expr("min(is_paid) < max(is_paid) AS has_both")
    )
    return (
        lookup(
            level_events,
            materialize_lookup(user_days.filter("has_both")),
            ["user_id", "day"],
            "left",
        )
        .groupBy("user_id", "day", expr("IF(has_both, ts, NULL) AS moment"))
        .agg(F.min("ts").alias("ts"), F.max("is_paid").alias("is_paid"))
        .drop("day", "moment")
    )
