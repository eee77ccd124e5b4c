"""Catalogue coverage of played songs: match rates, missing songs and fuzzy matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from playmart.functions import clock
from playmart.functions.text import cleaned
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import lookup, union_all
from playmart.operators.ranking import first_row
from playmart.operators.repeats import fingerprint
from playmart.schemas import inputs
from playmart.sources.tables import create_literal_df
from playmart.star.events import filter_plays
from playmart.star.matching import MatchRule, as_logged
from playmart.workspace import materialize

_SONG_KEY = ["artist", "song"]


def compare_match_rules(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count the matched plays, ambiguous plays and resulting fact rows for each match rule.

    Both sides are pre-aggregated by join key, so fact rows are counted by multiplication without materializing them.
    """
    join_keys = ["rule", *_SONG_KEY, "seconds"]
    play_counts = _explode_join_keys(
        filter_plays(events)
        .groupBy(*_SONG_KEY, "length")
        .agg(count("*").alias("plays")),
        "length",
    )
    record_counts = (
        _explode_join_keys(as_logged(records), "duration")
        .groupBy(*join_keys)
        .agg(count("*").alias("records"), count_distinct("song_id").alias("songs"))
    )
    zero_counts = create_literal_df(
        events.sparkSession,
        [(rule.value, 0) for rule in MatchRule],
        "rule string, plays bigint",
    )
    return (
        union_all([lookup(play_counts, record_counts, join_keys, "left"), zero_counts])
        .groupBy("rule")
        .agg(
            expr("sum(plays) AS plays"),
            expr("sum(IF(records > 0, plays, 0)) AS matched_plays"),
            expr("sum(IF(songs > 1, plays, 0)) AS ambiguous_plays"),
            expr("sum(plays * coalesce(records, 1)) AS fact_rows"),
        )
    )


def find_missing_songs(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return played songs with no exact catalogue match, with play statistics and whether the artist is known."""
    plays = filter_plays(events, *_SONG_KEY).select(
        *_SONG_KEY, "userid", "ts", *fingerprint(inputs.EVENTS.names)
    )
    play_stats = (
        _find_unmatched_titles(plays, records)
        .distinct()
        .groupBy(*_SONG_KEY)
        .agg(
            count("*").alias("plays"),
            count_distinct("userid").alias("listeners"),
            clock.utc_second(F.max("ts")).alias("last_played"),
        )
    )
    known_artists = (
        as_logged(records).select("artist").distinct().withColumn("known", lit(True))
    )
    return lookup(play_stats, known_artists, ["artist"], "left").selectExpr(
        *_SONG_KEY,
        "IF(known, 'unknown_title', 'unknown_artist') AS reason",
        "plays",
        "listeners",
        "last_played"
    )


def find_fuzzy_matches(
    events: DataFrame, records: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match played songs with no exact match to the same artist's closest title, ignoring case and padding.

    Returns the lowest ``song_id`` at the minimum edit distance (``edits``) and the number of songs tied at that
    distance (``candidates``).
    """
    unmatched = _find_unmatched_titles(
        filter_plays(events, *_SONG_KEY).select(*_SONG_KEY).distinct(), records
    )
    unmatched = materialize(
        unmatched.withColumns({"name": cleaned("artist"), "probe": cleaned("song")}),
        "missed",
    )
    catalog = records.select(
        cleaned("artist_name").alias("name"),
        cleaned("title").alias("target"),
        "song_id",
    )
    probes = unmatched.select("name", "probe").distinct()
    targets = catalog.select("name", "target").distinct()
    by_distance = (
        lookup(
            catalog.distinct(),
            edit_distance_join(probes, targets, ["name"], max_edits),
            ["name", "target"],
        )
        .groupBy("name", "probe", "edits")
        .agg(
            F.min("song_id").alias("song_id"),
            count_distinct("song_id").alias("candidates"),
        )
    )
    best_matches = first_row(by_distance, ["name", "probe"], ["edits"])
    return lookup(unmatched, best_matches, ["name", "probe"]).select(
        *_SONG_KEY, "song_id", "edits", "candidates"
    )


def _find_unmatched_titles(titles: DataFrame, records: DataFrame) -> DataFrame:
    return lookup(
        titles, as_logged(records).select(*_SONG_KEY).distinct(), _SONG_KEY, "left_anti"
    )


def _explode_join_keys(df: DataFrame, duration_col: str) -> DataFrame:
    keys = [
        struct(lit(rule.value).alias("rule"), rule.key(duration_col).alias("seconds"))
        for rule in MatchRule
    ]
    return df.select("*", inline(array(*keys)))
