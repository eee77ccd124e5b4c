"""Tests for failure recovery and late-arriving data in the streaming jobs."""

import os
import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from playmart.sources.raw_files import read_lines_stream
from playmart.star.facts import warehouse_index
from playmart.streaming import loads, metrics
from playmart.streaming.job import StreamJob
from playmart.streaming.replay import replay
from tests.support import (
    make_event,
    events,
    make_log_line,
    to_epoch_millis,
    record,
    records,
    collect_sorted_rows,
    write_files,
)


class RestartBeforeCommit(StreamJob):
    """Fail a job after each batch is written but before Spark commits it, then restart with a new instance."""

    def __init__(self, job_factory):
        super().__init__(job_factory().spark, job_factory().output)
        self.create = job_factory
        self.written = []

    def start(self, *streams):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            super().start(*streams).awaitTermination()
        return super().start(*streams)

    def select(self, *streams):
        return self.create().select(*streams)

    def add_batch(self, batch_df, batch_id):
        self.create().add_batch(batch_df, batch_id)
        self.written.append(batch_id)
        if self.written.count(batch_id) == 1:
            raise RuntimeError("stopped on purpose")

    def read(self):
        return self.create().read()


def test_log_staging_ingests_each_new_file_once_regardless_of_age(spark, tmp_path):
    job = RestartBeforeCommit(
        lambda: loads.LogStagingJob(spark, str(tmp_path / "staged"))
    )
    input_dir = write_files(
        tmp_path / "watched",
        {"a/1.json": [make_log_line(ts=5), "", make_log_line(ts=7, page="Home")]},
    )
    job.start(read_lines_stream(spark, input_dir)).awaitTermination()
    write_files(tmp_path / "watched", {"b/c/2.json": ["junk"]})
    one_year_ago = time.time() - 365 * 86_400
    os.utime(f"{input_dir}/b/c/2.json", (one_year_ago, one_year_ago))
    job.start(read_lines_stream(spark, input_dir)).awaitTermination()
    assert [row[1:] for row in collect_sorted_rows(job.read())] == [
        (2, 1, 1, 5, 7),
        (0, 1, 0, None, None),
    ]


def test_play_matches_song_arriving_within_seven_days(spark, tmp_path):
    job = loads.LateSongMatchJob(spark, str(tmp_path))
    job.add_batch(
        job.select(events(spark, make_event(), make_event(song="Day")), records(spark)),
        0,
    )
    assert collect_sorted_rows(job.read(), "song", "song_id") == [
        ("Day", None),
        ("Night", None),
    ]
    late_songs_df = records(
        spark,
        record(load_date=date(2024, 12, 8)),
        record(title="Day", load_date=date(2024, 12, 9)),
    )
    job.add_batch(job.select(events(spark, make_event()), late_songs_df), 1)
    assert collect_sorted_rows(job.read(), "song", "song_id") == [
        ("Day", None),
        ("Night", "S1"),
    ]


def test_out_of_order_play_merges_sessions_and_late_play_goes_to_late_table(
    spark, tmp_path
):
    def make_play(event_time: str, log_day: int) -> dict:
        return make_event(
            ts=to_epoch_millis(f"2024-12-01T{event_time}"),
            log_date=date(2024, 12, log_day),
        )

    job = metrics.PlaySessionizer(spark, str(tmp_path))
    job.add_batch(
        job.select(events(spark, make_play("10:00", 1), make_play("11:00", 3))), 0
    )
    assert job.read().count() == 2
    job.add_batch(
        job.select(events(spark, make_play("10:30", 3), make_play("11:01", 4))), 1
    )
    assert collect_sorted_rows(job.read()) == [
        (1, datetime(2024, 12, 1, 10), datetime(2024, 12, 1, 11), 3)
    ]
    assert collect_sorted_rows(job.late.read(), "log_date") == [(date(2024, 12, 4),)]

    backfill_df = events(
        spark,
        make_play("09:45", 1),
        make_event(ts=to_epoch_millis("2024-11-20"), log_date=date(2024, 11, 20)),
    )
    job.add_batch(job.select(backfill_df), 2)
    assert collect_sorted_rows(job.read()) == [
        (1, datetime(2024, 12, 1, 9, 45), datetime(2024, 12, 1, 11), 4)
    ]
    assert collect_sorted_rows(job.late.read(), "log_date") == [
        (date(2024, 11, 20),),
        (date(2024, 12, 4),),
    ]


def test_songplays_job_quarantines_microsecond_timestamps(spark, tmp_path):
    job = loads.SongplaysJob(spark, str(tmp_path), warehouse_index(records(spark)))
    job.add_batch(
        job.select(
            events(spark, make_event(), make_event(ts=1000 * make_event()["ts"]))
        ),
        0,
    )
    assert (job.read().count(), collect_sorted_rows(job.rejects.read(), "reason")) == (
        1,
        [("on_calendar(ts)",)],
    )


def test_hourly_plays_counts_distinct_listeners_across_batches(spark, tmp_path):
    job = metrics.HourlyPlaysAggregator(spark, str(tmp_path))
    job.add_batch(job.select(events(spark, make_event())), 0)
    job.add_batch(
        job.select(
            events(
                spark,
                make_event(),
                make_event(userid=2),
                make_event(userid=3, log_date=date(2024, 12, 4)),
            )
        ),
        1,
    )
    assert collect_sorted_rows(job.read()) == [
        (datetime(2024, 12, 1, 10), "free", 3, 2, 1)
    ]
    assert collect_sorted_rows(job.late.read(), "userid") == [(3,)]


def test_duplicate_key_in_later_batch_fails_previously_passing_day(spark, tmp_path):
    job = metrics.DailyQualityChecker(spark, str(tmp_path))
    job.add_batch(
        job.select(
            events(spark, make_event(), make_event(iteminsession=1, level="paid"))
        ),
        0,
    )
    assert collect_sorted_rows(job.read(), "repeated_keys", "passed") == [(0, True)]
    job.add_batch(job.select(events(spark, make_event())), 1)
    assert collect_sorted_rows(job.read(), "repeated_keys", "passed") == [(1, False)]


@pytest.mark.parametrize(
    "kind",
    [
        loads.UsersJob,
        metrics.HourlyPlaysAggregator,
        metrics.PlaySessionizer,
        metrics.DailyQualityChecker,
    ],
)
def test_empty_batches_leave_output_unchanged(spark, tmp_path, kind):
    job, results = kind(spark, str(tmp_path)), []
    for batch_id, rows in enumerate([[], [make_event()], []]):
        job.add_batch(job.select(events(spark, *rows)), batch_id)
        results.append(collect_sorted_rows(job.read()))
    assert [len(rows) for rows in results] == [0, 1, 1] and results[1] == results[2]
