"""Song and artist ID lookup for plays. The event log identifies a song only by title, artist name and length."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, lit

from playmart.operators.joins import (
    replicate_rows,
    fits_broadcast,
    lookup,
    split_lookup,
)
from playmart.star import dimensions
from playmart.workspace import materialize


class MatchRule(Enum):
    """How duration is compared, in addition to title and artist name. Strings match exactly; nulls never match."""

    TITLE_ARTIST = "title_artist"
    EXACT_DURATION = "exact_duration"
    ROUNDED_DURATION = "rounded_duration"

    def key(self, duration_column: str) -> Column:
        """Return the duration component of the join key."""
        if self is MatchRule.TITLE_ARTIST:
            return lit(0.0)
        return (
            F.round(duration_column)
            if self is MatchRule.ROUNDED_DURATION
            else col(duration_column)
        )


def as_logged(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's title and artist name columns to their event log names, ``song`` and ``artist``."""
    return catalog.withColumnsRenamed({"title": "song", "artist_name": "artist"})


def join_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join songs to artists to form the lookup catalog, adding ``artist_name`` and ``artist_location``."""
    artist_lookup = artists.selectExpr(
        "artist_id", "name AS artist_name", "location AS artist_location"
    )
    return lookup(songs, artist_lookup, ["artist_id"])


def build_catalog(records: DataFrame) -> DataFrame:
    """Build the lookup catalog from staged song records, with one row per song_id."""
    return join_catalog(dimensions.songs(records), dimensions.artists(records))


class SongIndex:
    """Song and artist ID lookup table for one match rule, materialized once and reused across loads.

    ``songs`` must have title, artist_name, duration, song_id and artist_id. With ``repeats``, each duplicate of a song
    produces its own match. Duplicates are stored as one entry with a count, so no join task has to hold them all.
    """

    _KEY = ("song", "artist", "_seconds")

    def __init__(self, songs: DataFrame, rule: MatchRule, repeats: bool = False):
        self.rule = rule
        self.repeats = repeats
        keyed_songs = as_logged(songs).withColumn("_seconds", rule.key("duration"))
        song_counts = keyed_songs.groupBy(*self._KEY, "song_id", "artist_id").agg(
            count("*").alias("_copies")
        )
        entries = materialize(song_counts, "lookup")
        self._small = fits_broadcast(entries)
        self._entries = broadcast(entries) if self._small else entries

    def match(self, plays: DataFrame, stored: bool = False) -> DataFrame:
        """Left join plays to the index, adding ``song_id``, ``artist_id`` and ``matched``.

        Each play yields one row per match, or one row with null IDs. Set ``stored`` if the plays are cheap to re-read:
        when the index is too large to broadcast, they are then counted first and only plays of infrequent songs
        are shuffled.
        """
        join_fn = split_lookup if stored and not self._small else lookup
        joined = join_fn(
            plays.withColumn("_seconds", self.rule.key("length")),
            self._entries,
            self._KEY,
            "left",
        )
        if self.repeats:
            joined = replicate_rows(joined, coalesce("_copies", lit(1)), "_copy")
        return joined.withColumn("matched", isnotnull("_copies")).drop(
            "_seconds", "_copies", "_copy"
        )
