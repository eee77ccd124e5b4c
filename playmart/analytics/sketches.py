"""Analytics based on bounded-size sketches that can be merged across tasks and days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from playmart.functions import clock
from playmart.schemas import Table
from playmart.star.events import filter_not_null, filter_plays

LISTENER_SKETCHES = Table(
    "listener_sketches", {"artist": "string", "day": "date", "sketch": "binary"}
)

# HyperLogLog with 2^14 registers: 0.8% standard error in at most 16 kB, and far less at low cardinality.
_REGISTER_BITS = 14
# Limits the relative rank error of percentiles to 1 / 10,000.
_PERCENTILE_ACCURACY = 10_000


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build the ``LISTENER_SKETCHES`` rows: one HyperLogLog sketch of listeners per artist and day."""
    by_artist_day = filter_plays(events, "artist", "userid", "ts").groupBy(
        "artist", clock.utc_date("ts").alias("day")
    )
    return by_artist_day.agg(hll_sketch_agg("userid", _REGISTER_BITS).alias("sketch"))


def estimate_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each artist's listeners per month (``YYYY-MM``) and overall (``all``)."""
    periods = sketches.withColumn(
        "period", expr("explode(array(left(string(day), 7), 'all'))")
    )
    return periods.groupBy("artist", "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners")
    )


def estimate_session_length_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate session length percentiles in milliseconds, grouped by session start month."""
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        filter_not_null(events, "sessionid", "ts")
        .groupBy("sessionid")
        .agg(
            clock.month_start(F.min("ts")).alias("month_start"),
            (F.max("ts") - F.min("ts")).alias("span"),
        )
        .groupBy("month_start")
        .agg(
            count("*").alias("sessions"),
            percentile_approx("span", quantiles, _PERCENTILE_ACCURACY).alias("spans"),
        )
    )
    percentile_cols = explode(map_from_arrays(lit(list(percentiles)), "spans")).alias(
        "percentile", "length_ms"
    )
    return monthly_stats.select("*", percentile_cols).select(
        "month_start", "percentile", "sessions", "length_ms"
    )


def find_frequent_songs(events: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find songs with at least ``1 / inverse_support`` of all plays, without shuffling a count for every song.

    A frequent-items sketch with ``2 * inverse_support`` counters has no false negatives. A second scan counts only
    those candidates, so the reported counts are exact.
    """
    plays = filter_plays(events, "artist", "song").withColumn(
        "fingerprint", xxhash64("artist", "song")
    )
    candidates = plays.freqItems(["fingerprint"], 1 / (2 * inverse_support))
    return (
        plays.join(
            broadcast(
                candidates.selectExpr("explode(fingerprint_freqItems) AS fingerprint")
            ),
            "fingerprint",
        )
        .groupBy("artist", "song")
        .agg(count("*").alias("plays"))
        .withColumn("total_plays", plays.agg(count("*")).scalar())
        .filter(col("plays") * inverse_support >= col("total_plays"))
    )
