"""Tests that results stay correct when tasks fail partway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from playmart.concurrency import run_concurrently
from playmart.operators.numbering import number_rows
from playmart.schemas import Table
from playmart.sinks import Folder
from tests.support import collect_sorted_rows, create_session

NUM_ROWS = 900


@pytest.fixture
def unreliable(spark):
    """Return a DataFrame of IDs whose tasks fail after partial output, then reverse their batch order on retry."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield next(batches)
            raise OSError("lost on purpose")
        yield from reversed(list(batches))

    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    )
    return session.range(NUM_ROWS, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_row_numbers_have_no_gaps_or_duplicates(unreliable):
    numbered_df = number_rows(unreliable, "number")
    assert (
        collect_sorted_rows(numbered_df, "number")
        == collect_sorted_rows(numbered_df, "id")
        == list(zip(range(NUM_ROWS)))
    )


def test_load_writes_each_row_once_with_unique_id(unreliable, tmp_path):
    table = Table("items", {"key": "bigint", "id": "bigint"}, unique_id="key")
    target = Folder(unreliable.sparkSession, str(tmp_path), table)
    target.load(unreliable)
    assert collect_sorted_rows(target.read(), "id") == list(zip(range(NUM_ROWS)))
    assert len(set(collect_sorted_rows(target.read(), "key"))) == NUM_ROWS


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
