"""Streaming loads: raw logs into staging, and staged events into the fact table and the users dimension."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from playmart.concurrency import run_concurrently
from playmart.loads.facts import validate_and_append, find_new_rows
from playmart.operators.joins import (
    broadcast_if_small,
    lookup,
    union_all,
    prefilter_by_keys,
)
from playmart.operators.repeats import unseen_rows
from playmart.schemas import Table, inputs, lake
from playmart.schemas.table import DAY_COLUMNS
from playmart.sinks import Folder, LoadMode, MergingFolder
from playmart.staging.load import StagingFolder
from playmart.staging.records import RecordFormat
from playmart.star import dimensions
from playmart.star.events import IS_PLAY, filter_not_null, filter_plays
from playmart.star.facts import FACT_SOURCE_COLUMNS, UNKEYED_SONGPLAYS, fact_rows
from playmart.star.matching import SongIndex, as_logged
from playmart.streaming.job import StreamJob
from playmart.workspace import cached

DELIVERED_SONGS = Table(
    "delivered_songs",
    {"artist": "string", "song": "string", "song_id": "string", "load_date": "date"},
    sort_by=("song",),
)
_DELIVERED_PLAY_COLUMNS = {
    "log_date": "date",
    "ts": "bigint",
    "user_id": "bigint",
    "session_id": "bigint",
    "artist": "string",
    "song": "string",
}
MATCHED_PLAYS = Table(
    "matched_plays",
    {**_DELIVERED_PLAY_COLUMNS, "song_id": "string"},
    sort_by=("log_date",),
)
_MATCH_KEY = ("artist", "song")


class LogStagingJob(StreamJob):
    """Stages the (file_path, line) rows from ``read_lines_stream``, matching field names case-insensitively."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.staging = StagingFolder(
            spark, output, RecordFormat.any_case(inputs.EVENTS), batch="bigint"
        )

    def select(self, lines: DataFrame) -> DataFrame:
        return lines

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.staging.load(batch, LoadMode.RELOAD, {"batch": batch_id})

    def read(self, by: Column | str = "file_path") -> DataFrame:
        """Return staged, rejected and play counts and the ``ts`` range, per file or other ``by`` group."""
        return (
            union_all([self.staging.staged(), self.staging.rejected()])
            .groupBy(by)
            .agg(
                expr("count_if(reason IS NULL) AS staged"),
                expr("count(reason) AS rejected"),
                expr(f"count_if({IS_PLAY}) AS plays"),
                expr("min(ts) AS min_ts"),
                expr("max(ts) AS max_ts"),
            )
        )


class SongplaysJob(StreamJob):
    """Appends deduplicated fact rows from an event stream, no matter how late a play or its duplicate arrives."""

    def __init__(self, spark: SparkSession, output: str, index: SongIndex):
        super().__init__(spark, output)
        self.index = index
        self.fact = Folder(spark, output, UNKEYED_SONGPLAYS.by_day())
        self.rejects = self._by_batch(UNKEYED_SONGPLAYS.rejects())

    def select(self, events: DataFrame) -> DataFrame:
        return filter_plays(events).select(*FACT_SOURCE_COLUMNS)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        validate_and_append(
            batch,
            ["ts"],
            lambda plays: fact_rows(self.index.match(plays, stored=True)),
            lambda df: self.fact.load(find_new_rows(self.fact, df), LoadMode.APPEND),
            self.rejects,
            {"batch": batch_id},
        )

    def read(self) -> DataFrame:
        return self.fact.read().drop(*DAY_COLUMNS)


class UsersJob(StreamJob):
    """Upserts one row per user from their latest play. Out-of-order plays never overwrite newer values."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        users_table = lake.USERS.with_columns(last_ts="bigint")
        self.users = MergingFolder(
            spark, output, users_table, dimensions.latest_sightings
        )

    def select(self, events: DataFrame) -> DataFrame:
        return dimensions.extract_user_records(events)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.users.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self.users.read()


class LateSongMatchJob(StreamJob):
    """Joins a play stream to a catalog stream, allowing a song to arrive up to ``wait_days`` after its play.

    Each play is written once, with the matches known on arrival. Matches from late-arriving song records go to a
    second table, so nothing is rewritten and either stream may run ahead of the other. The catalog is deduplicated
    to each song's earliest load date, and a small batch reads only the titles it contains.
    """

    def __init__(self, spark: SparkSession, output: str, wait_days: int = 7):
        super().__init__(spark, output)
        self.wait_days = wait_days
        self.catalog = MergingFolder(spark, output, DELIVERED_SONGS, self._earliest)
        self.plays = self._history(MATCHED_PLAYS)
        self.late_matches = self._by_batch(replace(MATCHED_PLAYS, name="late_matches"))

    def select(self, events: DataFrame, records: DataFrame) -> DataFrame:
        plays = filter_plays(events).withColumnsRenamed(
            {"userid": "user_id", "sessionid": "session_id"}
        )
        return union_all(
            [
                plays.select(*_DELIVERED_PLAY_COLUMNS),
                as_logged(records).select(*DELIVERED_SONGS.names),
            ]
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The catalog is written last, so its version acts as the commit marker for the whole batch.
        if self.catalog.version() >= batch_id:
            return
        plays = filter_not_null(batch, "log_date").select(*_DELIVERED_PLAY_COLUMNS)
        records = filter_not_null(batch, "load_date")
        date_bounds = batch.agg(
            F.min("log_date"), F.max("log_date"), F.min("load_date")
        )
        min_log_date, max_log_date, min_load_date = date_bounds.first()
        with cached(self._first_deliveries(batch)) as song_load_dates:
            songs = broadcast_if_small(song_load_dates)
            tasks = []
            if min_log_date:
                tasks.append(
                    lambda: self._match_new(
                        plays, songs, min_log_date, max_log_date, batch_id
                    )
                )
            if min_load_date:
                tasks.append(
                    lambda: self._match_waiting(songs, min_load_date, batch_id)
                )
            run_concurrently(self.spark, tasks)
        if min_load_date:
            self.catalog.add(records, batch_id)

    def read(self) -> DataFrame:
        plays, late_matches = (
            table.read().select(*MATCHED_PLAYS.names)
            for table in (self.plays, self.late_matches)
        )
        unmatched_plays = unseen_rows(
            plays.filter("song_id IS NULL").drop("song_id"), late_matches
        )
        return union_all(
            [filter_not_null(plays, "song_id"), late_matches, unmatched_plays]
        )

    @staticmethod
    def _earliest(records: DataFrame) -> DataFrame:
        return records.groupBy(*_MATCH_KEY, "song_id").agg(
            F.min("load_date").alias("load_date")
        )

    def _first_deliveries(self, batch: DataFrame) -> DataFrame:
        """Return the earliest load dates for the titles in the batch.

        ``loaded`` includes the batch's own song records; ``loaded_before`` excludes them.
        """
        existing_songs = prefilter_by_keys(
            self.catalog.read_unmerged(), batch, "song"
        ).withColumn("before", col("load_date"))
        grouped_songs = union_all(
            [existing_songs, filter_not_null(batch, "load_date")]
        ).groupBy(*_MATCH_KEY, "song_id")
        return grouped_songs.agg(
            F.min("load_date").alias("loaded"), F.min("before").alias("loaded_before")
        )

    def _match_new(
        self,
        plays: DataFrame,
        songs: DataFrame,
        min_log_date: date,
        max_log_date: date,
        batch_id: int,
    ) -> None:
        new_plays = unseen_rows(plays, self._earlier_plays(min_log_date, batch_id))
        matched_plays = lookup(
            new_plays, songs, _MATCH_KEY, "left", also=self._in_time("loaded")
        )
        self.plays.load(
            matched_plays, partition={"last_day": max_log_date, "batch": batch_id}
        )

    def _match_waiting(
        self, songs: DataFrame, min_load_date: date, batch_id: int
    ) -> None:
        candidate_plays = self._earlier_plays(
            min_load_date - timedelta(self.wait_days), batch_id
        )
        is_new_match = self._in_time("loaded") & ~self._in_time("loaded_before")
        self.late_matches.load(
            lookup(candidate_plays, songs, _MATCH_KEY, also=is_new_match).distinct(),
            partition={"batch": batch_id},
        )

    def _earlier_plays(self, start_date: date, batch_id: int) -> DataFrame:
        previous_plays = self.plays.read_since(start_date).filter(
            (col("batch") < batch_id) & (col("log_date") >= start_date)
        )
        return previous_plays.select(*_DELIVERED_PLAY_COLUMNS)

    def _in_time(self, load_date_column: str) -> Column:
        return (datediff(load_date_column, "log_date") <= self.wait_days).eqNullSafe(
            True
        )
