"""Replay stored tables through a streaming job in their original delivery order."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart import filesystem
from playmart.concurrency import run_concurrently
from playmart.operators.joins import union_all
from playmart.streaming.job import StreamJob
from playmart.workspace import new_folder_path


class ReplaySource:
    """A file stream source that replays a table into a watched folder, one date range at a time."""

    def __init__(self, rows: DataFrame, date_column: str):
        self.rows = rows
        self.delivered_on = col(date_column)
        self._folder = new_folder_path(rows.sparkSession, "feed")
        filesystem.make_folder(rows.sparkSession, f"{self._folder}/watched")

    def pack(self, start_date: date, end_date: date) -> None:
        """Write the rows in an inclusive date range to a staging folder that the stream does not read."""
        self.rows.filter(self.delivered_on.between(start_date, end_date)).write.parquet(
            f"{self._folder}/packed/{start_date}"
        )

    def deliver(self, start_date: date) -> None:
        """Move all files for a staged date range into the watched folder in one operation."""
        filesystem.move(
            self.rows.sparkSession,
            f"{self._folder}/packed/{start_date}",
            f"{self._folder}/watched/{start_date}",
        )

    def stream(self) -> DataFrame:
        """Read the watched folder as a streaming DataFrame."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        return reader.parquet(f"{self._folder}/watched", recursiveFileLookup=True)


def replay(job: StreamJob, *sources: ReplaySource, num_batches: int = 3) -> DataFrame:
    """Replay the sources in equal-length date ranges and return the job's final result.

    The job starts and stops once per range, so every run after the first resumes from the checkpoint.
    """
    date_ranges = _batch_date_ranges(sources, num_batches)
    run_concurrently(
        job.spark,
        [
            partial(source.pack, *date_range)
            for date_range in date_ranges
            for source in sources
        ],
    )
    for start_date, _ in date_ranges:
        for source in sources:
            source.deliver(start_date)
        job.start(*(source.stream() for source in sources)).awaitTermination()
    return job.read()


def _batch_date_ranges(
    sources: tuple[ReplaySource, ...], num_batches: int
) -> list[tuple[date, date]]:
    dates = union_all(
        source.rows.select(source.delivered_on.alias("day")) for source in sources
    )
    min_date, max_date = dates.agg(F.min("day"), F.max("day")).first()
    if min_date is None:
        return []
    days_per_batch = (max_date - min_date).days // num_batches + 1
    start_dates = [
        min_date + timedelta(offset)
        for offset in range(0, (max_date - min_date).days + 1, days_per_batch)
    ]
    return [
        (start_date, start_date + timedelta(days_per_batch - 1))
        for start_date in start_dates
    ]
