"""Session analytics: summaries, skip rates and song transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, try_divide

from playmart.functions import clock
from playmart.operators.ranking import top_rows
from playmart.operators.sequence import distinct_with_next
from playmart.star.events import (
    IS_PLAY,
    deduplicate_events,
    filter_not_null,
    filter_plays,
)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start and end time, event, play and user counts, and first and last page."""
    deduped = deduplicate_events(
        filter_not_null(events, "sessionid", "ts"),
        "sessionid",
        "ts",
        "iteminsession",
        "page",
        "userid",
    )
    sessions = deduped.groupBy("sessionid").agg(
        expr("min(struct(ts, iteminsession, page)) AS opening"),
        expr("max(struct(ts, iteminsession, page)) AS closing"),
        expr("count(*) AS events"),
        expr(f"count_if({IS_PLAY}) AS plays"),
        expr("count(DISTINCT userid) AS users"),
    )
    return sessions.select(
        col("sessionid").alias("session_id"),
        clock.utc_time("opening.ts").alias("started"),
        clock.utc_time("closing.ts").alias("ended"),
        "events",
        "plays",
        "users",
        col("opening.page").alias("first_page"),
        col("closing.page").alias("last_page"),
    )


def build_play_sequence(events: DataFrame) -> DataFrame:
    """Return distinct (sessionid, ts, artist, song) rows, each with the ``next`` play in its session."""
    order_by = ["ts", "artist", "song"]
    return distinct_with_next(
        filter_plays(events, "sessionid", *order_by), "sessionid", order_by
    )


def compute_skip_rates(
    events: DataFrame, threshold_ms: int = 30 * clock.SECOND
) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts less than ``threshold_ms`` later."""
    by_song = build_play_sequence(events).groupBy("artist", "song")
    return by_song.agg(
        count("*").alias("plays"),
        count("next").alias("followed"),
        count_if(col("next.ts") - col("ts") < threshold_ms).alias("skips"),
    ).withColumn("skip_rate", try_divide("skips", "followed"))


def find_top_next_songs(events: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each song's ``top_k`` most frequent next songs, with their share of all transitions from that song."""
    transitions = (
        filter_not_null(build_play_sequence(events), "next")
        .groupBy(
            "artist",
            "song",
            col("next.artist").alias("next_artist"),
            col("next.song").alias("next_song"),
        )
        .agg(count("*").alias("transitions"))
    )
    # Join the totals after the top-k filter; a window sum would send all of a popular song's transitions to one task.
    totals = transitions.groupBy("artist", "song").agg(
        F.sum("transitions").alias("total")
    )
    return (
        top_rows(
            transitions,
            ["artist", "song"],
            [desc("transitions"), "next_artist", "next_song"],
            top_k,
        )
        .join(totals, ["artist", "song"])
        .selectExpr(
            "artist",
            "song",
            "rank",
            "next_artist",
            "next_song",
            "transitions",
            "transitions / total AS share",
        )
    )
