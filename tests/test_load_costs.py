"""Tests that loading a single-row batch reads no more rows when the history is ten times larger."""

from datetime import date

import pytest

from playmart.loads import facts
from playmart.loads.dimensions import MergedUsers
from playmart.loads.rematch import RematchedFact, get_earliest_records
from playmart.sinks import Folder
from playmart.star.facts import hourly_index, build_lake_index, warehouse_index
from playmart.streaming import loads
from playmart.workspace import materialize
from tests.support import (
    make_event,
    events,
    to_epoch_millis,
    record,
    records,
    count_rows_read,
)

NEW_PLAY = make_event(song="New", userid=-1)
NEW_SONG = record(title="New", song_id="new", load_date=date(2024, 12, 2))


def history(spark, num_months: int):
    """Build historical plays, each with a unique user and title, and song records for half of them."""
    days = [
        date(2024, month, 1 + i % 28)
        for month in range(1, num_months + 1)
        for i in range(100)
    ]
    plays = [
        make_event(
            ts=to_epoch_millis(str(day)), log_date=day, userid=n, song=f"Gone {n}"
        )
        for n, day in enumerate(days)
    ]
    songs = [
        record(song_id=str(n), title=f"Gone {n}", load_date=day)
        for n, day in enumerate(days)
        if n % 2
    ]
    return events(spark, *plays), records(spark, *songs)


def make_append_setup(append, table, build_index):
    def setup(spark, output):
        target = Folder(spark, output, table)
        rejects = Folder(spark, output, facts.REJECTED_PLAYS)
        song_index = build_index(records(spark, record()))
        return lambda plays_df, _, batch_id: append(
            target, rejects, plays_df, song_index, batch_id
        )

    return setup


def refreshing(spark, output):
    target = Folder(spark, output, facts.MONTHLY_SONGPLAYS)
    song_index = build_lake_index(records(spark, record()))
    return lambda plays_df, *_: facts.refresh_months(target, plays_df, song_index)


def rematching(spark, output):
    def load_batch(plays_df, songs_df, _):
        earliest_songs_df = get_earliest_records(songs_df)
        RematchedFact(spark, output).add_plays(plays_df, earliest_songs_df)
        RematchedFact(spark, output).rematch(earliest_songs_df)

    return load_batch


def merging_users(spark, output):
    return lambda plays_df, *_: MergedUsers(spark, output).merge(plays_df)


def streaming(job_factory, with_records=False):
    def setup(spark, output):
        job = job_factory(spark, output)
        return lambda plays_df, songs_df, batch_id: job.add_batch(
            job.select(plays_df, *[songs_df] * with_records), batch_id
        )

    return setup


LOADS = {
    "append once": make_append_setup(
        facts.append_once, facts.APPENDED_SONGPLAYS, hourly_index
    ),
    "append numbered": make_append_setup(
        facts.append_numbered, facts.NUMBERED_SONGPLAYS, warehouse_index
    ),
    "month refresh": refreshing,
    "rematch": rematching,
    "merged users": merging_users,
    "streamed fact": streaming(
        lambda spark, output: loads.SongplaysJob(
            spark, output, warehouse_index(records(spark))
        )
    ),
    "streamed users": streaming(loads.UsersJob),
    "streamed matches": streaming(loads.LateSongMatchJob, with_records=True),
}


@pytest.mark.parametrize("name", LOADS)
def test_rows_read_for_small_batch_do_not_grow_with_history(spark, tmp_path, name):
    batch = materialize(events(spark, NEW_PLAY), "plays"), materialize(
        records(spark, NEW_SONG), "songs"
    )
    rows_read = []
    for num_months in (1, 10):
        load_batch = LOADS[name](spark, str(tmp_path / str(num_months)))
        load_batch(*history(spark, num_months), 0)
        rows_read.append(
            count_rows_read(spark, lambda load_batch=load_batch: load_batch(*batch, 1))
        )
    assert 0 < rows_read[1] <= rows_read[0] < 50
