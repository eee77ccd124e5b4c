"""Persist the status of each step so that a restarted run resumes where it stopped."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql.functions import col, current_timestamp, lit

from playmart.concurrency import run_concurrently
from playmart.quality.checks import CheckFailed
from playmart.schemas import Table
from playmart.sinks import Database, LoadMode

log = logging.getLogger(__name__)

JOB_STEPS = Table(
    "job_steps",
    {
        "run_id": "string",
        "step": "string",
        "status": "string",
        "detail": "string",
        "recorded_at": "timestamp",
    },
)
FINISHED, FAILED = "finished", "failed"


@dataclass(frozen=True)
class Retries:
    """The maximum number of retries for a failed step and the delay before each retry."""

    times: int = 3
    delay_seconds: float = 300


class StepLog:
    """Executes a run's steps and records their status in ``job_steps``.

    A step is a function identified by its name. Steps must be idempotent, because a run can be interrupted after
    a step completes but before its status is recorded.
    """

    def __init__(self, database: Database, run_id: str, retries: Retries = Retries()):
        self.spark = database.spark
        self.run_id = run_id
        self.retries = retries
        database.create([JOB_STEPS])
        self._table = database[JOB_STEPS]
        # Concurrent Spark appends to the same table are unsafe.
        self._appending = threading.Lock()
        finished_df = self._table.read().filter(
            (col("run_id") == run_id) & (col("status") == FINISHED)
        )
        self._finished = {row.step for row in finished_df.select("step").collect()}

    def run(self, *steps: Callable[[], object]) -> None:
        """Run the steps concurrently, skipping any that this run has already finished."""
        run_concurrently(self.spark, [partial(self._run, step) for step in steps])

    def _run(self, step: Callable[[], object]) -> None:
        step_name = step.__name__
        if step_name in self._finished:
            log.info("Run %s: skipping %s, which has finished.", self.run_id, step_name)
            return
        for attempt in range(self.retries.times + 1):
            try:
                step()
                break
            except Exception as error:
                # Don't retry check failures: the same data would fail again.
                if isinstance(error, CheckFailed) or attempt == self.retries.times:
                    self._record(step_name, FAILED, str(error))
                    raise
                log.warning(
                    "Run %s: %s failed and will be tried again: %s",
                    self.run_id,
                    step_name,
                    error,
                )
                time.sleep(self.retries.delay_seconds)
        self._record(step_name, FINISHED)
        self._finished.add(step_name)

    def _record(self, step_name: str, status: str, detail: str | None = None) -> None:
        values = map(lit, (self.run_id, step_name, status, detail))
        entry_df = self.spark.range(1, numPartitions=1).select(
            *values, current_timestamp()
        )
        with self._appending:
            self._table.load(entry_df, LoadMode.APPEND, columns=JOB_STEPS.names)
        log.info("Run %s: %s %s.", self.run_id, step_name, status)
