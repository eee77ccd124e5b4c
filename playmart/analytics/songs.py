"""Song analytics: listener counts, trends and charts.

``catalog`` is the lookup catalogue from ``playmart.star.matching``. One side is pre-aggregated to one row per title
before plays are joined to the catalogue, which avoids join fan-out when many songs share a title.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    try_divide,
    unix_date,
)

from playmart.functions import clock
from playmart.operators.joins import lookup, materialize_lookup
from playmart.operators.ranking import top_rows
from playmart.operators.repeats import distinct_rows
from playmart.star.events import filter_plays
from playmart.star.matching import as_logged

_SONG_KEY = ("song", "artist")


def count_listeners_by_release_years(
    events: DataFrame, catalog: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row with the listener count for songs released in the year range, total listeners and their ratio."""
    titles = (
        as_logged(catalog)
        .filter(col("year").between(first_year, last_year))
        .select(*_SONG_KEY)
        .distinct()
    )
    return (
        lookup(
            filter_plays(events, "userid"),
            materialize_lookup(titles.withColumn("in_years", lit(True))),
            _SONG_KEY,
            "left",
        )
        .groupBy("userid")
        .agg(F.max("in_years").alias("in_years"))
        .selectExpr("count(in_years) AS listeners", "count(*) AS all_listeners")
        .withColumn("share", try_divide("listeners", "all_listeners"))
    )


def count_short_song_listeners(
    events: DataFrame, catalog: DataFrame, seconds: float
) -> DataFrame:
    """Return one row with the distinct listener and song counts for plays of songs shorter than ``seconds``."""
    titles = (
        as_logged(catalog)
        .filter(col("duration") < seconds)
        .groupBy(*_SONG_KEY)
        .agg(count("*").alias("songs"))
    )
    matched_plays = lookup(
        filter_plays(events, "userid"), materialize_lookup(titles), _SONG_KEY
    )
    grouped = matched_plays.groupingSets(
        [["userid"], [*_SONG_KEY, "songs"]], "userid", *_SONG_KEY, "songs"
    ).count()
    return grouped.selectExpr(
        "count(userid) AS listeners", "coalesce(sum(songs), 0) AS songs"
    )


def compute_monthly_trend(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each song's monthly play count and its change from the previous calendar month."""
    plays = _select_distinct_plays(filter_plays(events, "ts", *_SONG_KEY), "ts")
    monthly_counts = plays.groupBy(
        *_SONG_KEY, clock.month_start("ts").alias("start")
    ).count()
    prev_month_window = (
        Window.partitionBy(*_SONG_KEY)
        .orderBy(expr("year(start) * 12 + month(start)"))
        .rangeBetween(-1, -1)
    )
    trend = monthly_counts.withColumn(
        "previous", coalesce(F.sum("count").over(prev_month_window), lit(0))
    )
    return lookup(as_logged(catalog), trend, _SONG_KEY).selectExpr(
        "song_id",
        "year(start) AS year",
        "month(start) AS month",
        "count AS plays",
        "previous AS previous_plays",
        "count - previous AS change",
        "try_divide(count - previous, previous) AS growth",
    )


def count_plays_by_location(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count matched plays, distinct listeners and distinct artists by raw artist location."""
    plays = _select_distinct_plays(filter_plays(events, *_SONG_KEY), "userid")
    titles = (
        as_logged(catalog)
        .groupBy(*_SONG_KEY, "artist_id", "artist_location")
        .agg(count("*").alias("songs"))
    )
    return (
        lookup(plays, materialize_lookup(titles), _SONG_KEY)
        .groupBy("artist_location")
        .agg(
            F.sum("songs").alias("plays"),
            count_distinct("userid").alias("listeners"),
            count_distinct("artist_id").alias("artists"),
        )
    )


def build_weekly_chart(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` songs by listeners per location and week, with their rank in the previous week's chart."""
    listener_counts = (
        filter_plays(events, "ts", "userid", "location", *_SONG_KEY)
        .groupBy("location", clock.week_start("ts").alias("week_start"), *_SONG_KEY)
        .agg(count_distinct("userid").alias("listeners"))
    )
    chart = top_rows(
        listener_counts,
        ["location", "week_start"],
        [desc("listeners"), "artist", "song"],
        top_k,
    )
    prev_week_window = (
        Window.partitionBy("location", *_SONG_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_rank = F.max("rank").over(prev_week_window).alias("previous_rank")
    return chart.select(
        "location", "week_start", "rank", "artist", "song", "listeners", previous_rank
    )


def _select_distinct_plays(plays: DataFrame, extra_col: str) -> DataFrame:
    """Deduplicate plays at the fact table's grain and select the song key and ``extra_col``.

    ``ts`` is truncated to the second.
    """
    truncated_ts = (clock.slot("ts", clock.SECOND) * clock.SECOND).alias("ts")
    projected = plays.select(
        *_SONG_KEY,
        truncated_ts,
        "userid",
        "level",
        "sessionid",
        "location",
        "useragent"
    )
    return distinct_rows(projected, [*_SONG_KEY, extra_col])
