"""A fact table that backfills song and artist IDs for plays of late-arriving songs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from playmart.operators.joins import (
    lookup,
    materialize_lookup,
    union_all,
    prefilter_by_keys,
)
from playmart.operators.ranking import first_row
from playmart.sinks import VersionedFolder
from playmart.star import facts
from playmart.star.events import filter_plays

REMATCHED_SONGPLAYS = facts.UNKEYED_SONGPLAYS.with_columns(
    log_date="date", artist="string", song="string", load_date="date"
)

_MATCH_KEY = ["song", "artist"]
_MATCH_COLUMNS = ("song_id", "artist_id", "load_date")


def get_earliest_records(staged_songs: DataFrame) -> DataFrame:
    """Return the IDs and ``load_date`` of the earliest catalogue record for each (song, artist)."""
    songs = staged_songs.selectExpr(
        "title AS song", "artist_name AS artist", "load_date", "song_id", "artist_id"
    )
    return materialize_lookup(
        first_row(songs, _MATCH_KEY, ["load_date", "song_id", "artist_id"])
    )


class RematchedFact:
    """An append-only fact table of plays that commits each load or update as one atomic version.

    A play is stored as ``matched`` or ``missed``. An update re-appends the unmatched plays of newly arrived titles as
    ``rematched``, superseding all earlier ``missed`` rows for those titles. Files are sorted by title, so an update
    can skip the unmatched plays of other titles. A load reads no existing data.
    """

    def __init__(self, spark: SparkSession, parent: str):
        table = replace(REMATCHED_SONGPLAYS, sort_by=("song",)).partitioned(
            state="string"
        )
        self._versions = VersionedFolder(spark, parent, table)

    def read(self) -> DataFrame:
        """Return one row per play, with its current song and artist IDs."""
        all_versions = self._versions.read_all()
        return union_all(
            [all_versions.filter("state != 'missed'"), self._waiting(all_versions)]
        ).select(*REMATCHED_SONGPLAYS.names)

    def add_plays(self, events: DataFrame, earliest_records: DataFrame) -> None:
        """Append plays, matching each against the output of ``get_earliest_records`` as of its ``log_date``."""
        is_available = col("load_date") <= col("log_date")
        as_of_cols = {name: when(is_available, col(name)) for name in _MATCH_COLUMNS}
        matched = lookup(
            filter_plays(events), earliest_records, _MATCH_KEY, "left"
        ).withColumns(as_of_cols)
        new_rows = facts.fact_rows(matched, "log_date", "artist", "song", "load_date")
        self._versions.publish(
            new_rows.withColumn(
                "state", expr("IF(song_id IS NULL, 'missed', 'matched')")
            )
        )

    def rematch(self, earliest_records: DataFrame) -> None:
        """Backfill the IDs of unmatched plays from ``earliest_records``, such as those of a new catalogue batch."""
        unmatched = self._waiting(
            prefilter_by_keys(self._versions.read_all(), earliest_records, "song")
        )
        self._versions.publish(
            lookup(
                unmatched.drop(*_MATCH_COLUMNS), earliest_records, _MATCH_KEY
            ).withColumn("state", lit("rematched"))
        )

    @staticmethod
    def _waiting(all_versions: DataFrame) -> DataFrame:
        latest_rematches = (
            all_versions.filter("state = 'rematched'")
            .groupBy(*_MATCH_KEY)
            .agg(F.max("version").alias("updated"))
        )
        return lookup(
            all_versions.filter("state = 'missed'"),
            latest_rematches,
            _MATCH_KEY,
            "left_anti",
            expr("version < updated"),
        )
