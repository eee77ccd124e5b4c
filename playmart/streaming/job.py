"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import Table
from playmart.sinks import Folder


class StreamJob(ABC):
    """Incrementally updates tables under ``output`` from a stream, checkpointing to ``output/checkpoint``.

    Spark may replay the last micro-batch after a restart, so ``add_batch`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, process all available data and stop.
        """
        writer = self.select(*streams).writeStream.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self.add_batch).start()

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Filters are pushed down from here, but not from ``add_batch``."""

    @abstractmethod
    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the selected rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def _by_batch(self, table: Table) -> Folder:
        """Return a table partitioned by batch ID, so a replayed batch overwrites its own partition."""
        return Folder(self.spark, self.output, table.partitioned(batch="bigint"))

    def _history(self, table: Table) -> Folder:
        """Return a state table for later batches to read, partitioned by ``last_day`` and batch ID.

        ``last_day`` is the latest date in a batch. ``read_since`` prunes on it, so the cost of a batch depends on its
        lookback window, not on how long the stream has been running.
        """
        return Folder(
            self.spark, self.output, table.partitioned(last_day="date", batch="bigint")
        )
