"""Tests that incremental loads are idempotent and preserve existing rows."""

from datetime import date, datetime

import pytest

from playmart.loads import dimensions, facts, levels
from playmart.loads.rematch import RematchedFact, get_earliest_records
from playmart.schemas import inputs
from playmart.sinks import Folder, LoadMode, VersionedFolder
from playmart.star.facts import hourly_index, build_lake_index, warehouse_index
from playmart.workspace import materialize
from tests.support import (
    make_event,
    events,
    create_df,
    to_epoch_millis,
    get_parquet_file_mtimes,
    record,
    records,
    collect_sorted_rows,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


def test_user_merge_reports_outcomes_and_is_idempotent(spark, output):
    target = dimensions.MergedUsers(spark, output)
    existing_users = [
        {"userid": 1, "level": "free"},
        {"userid": 3, "level": "free"},
        {"userid": 3, "level": "paid"},
    ]
    target.adopt(create_df(spark, inputs.PRIOR_USERS, existing_users))
    plays_df = events(spark, make_event(level=None), make_event(userid=2))
    for expected_outcomes in (["updated", "inserted", "unchanged"], ["unchanged"] * 3):
        target.merge(plays_df)
        merged_rows = collect_sorted_rows(target.read(), "userid", "level", "outcome")
        assert merged_rows == list(
            zip([1, 2, 3], [None, "free", "paid"], expected_outcomes)
        )


def test_song_merge_keeps_latest_record_regardless_of_arrival_order(spark, output):
    old = record()
    new = record(year=None, load_date=date(2024, 12, 1))
    target = dimensions.open_merged_songs(spark, output)
    for song_record in (new, old, old):
        dimensions.merge_songs(target, records(spark, song_record))
    assert collect_sorted_rows(
        target.read(), "year", "first_loaded", "last_loaded"
    ) == [(None, old["load_date"], new["load_date"])]


def test_level_periods_are_contiguous_and_ties_resolve_to_paid(spark):
    observations = [
        (1, "free"),
        (2, "free"),
        (2, "paid"),
        (3, "paid"),
        (4, "Free"),
        (5, "free"),
    ]
    events_df = events(
        spark,
        *(
            make_event(ts=to_epoch_millis(f"2024-12-0{day}"), level=level)
            for day, level in observations
        ),
    )
    assert collect_sorted_rows(levels.build_level_history(events_df)) == [
        (1, 1, "free", datetime(2024, 12, 1), datetime(2024, 12, 2), False),
        (1, 2, "paid", datetime(2024, 12, 2), datetime(2024, 12, 5), False),
        (1, 3, "free", datetime(2024, 12, 5), None, True),
    ]


def test_append_completes_partial_load_and_is_idempotent(spark, output):
    target = Folder(spark, output, facts.APPENDED_SONGPLAYS)
    rejects = Folder(spark, output, facts.REJECTED_PLAYS)
    song_index = hourly_index(records(spark, record()))
    batch = [
        make_event(location=None),
        make_event(userid=None),
        make_event(song="Unlisted"),
        make_event(song="Unlisted"),
    ]
    facts.append_once(target, rejects, events(spark, *batch[:2]), song_index, 1)
    initial_mtimes = get_parquet_file_mtimes(target.path)
    for _ in range(2):
        facts.append_once(target, rejects, events(spark, *batch), song_index, 1)
        assert collect_sorted_rows(target.read(), "songid") == [(None,), ("S1",)]
        assert collect_sorted_rows(rejects.read(), "reason") == [("not_null(userid)",)]
    assert initial_mtimes.items() < get_parquet_file_mtimes(target.path).items()


def test_append_continues_id_sequence_and_preserves_existing_ids(spark, output):
    target = Folder(spark, output, facts.NUMBERED_SONGPLAYS)
    rejects = Folder(spark, output, facts.REJECTED_PLAYS)
    song_index = warehouse_index(records(spark, record()))
    facts.append_numbered(
        target,
        rejects,
        events(spark, make_event(), make_event(userid=2)),
        song_index,
        1,
    )
    initial_rows = collect_sorted_rows(
        target.read(), "songplay_id", "user_id", "load_no"
    )
    facts.append_numbered(
        target,
        rejects,
        events(spark, make_event(), make_event(userid=3), make_event(level=None)),
        song_index,
        2,
    )
    assert [row[0] for row in initial_rows] == [0, 1]
    assert collect_sorted_rows(target.read(), "songplay_id", "user_id", "load_no") == [
        *initial_rows,
        (2, 3, 2),
    ]
    assert collect_sorted_rows(rejects.read(), "reason") == [("not_null(level)",)]


def test_month_refresh_preserves_duplicate_plays_and_other_partitions(spark, output):
    target = Folder(spark, output, facts.MONTHLY_SONGPLAYS)
    song_index = build_lake_index(records(spark, record()))
    facts.refresh_months(
        target,
        events(spark, make_event(ts=to_epoch_millis("2024-11-30")), make_event()),
        song_index,
    )
    november_mtimes = get_parquet_file_mtimes(f"{target.path}/year=2024/month=11")
    late_event = make_event(log_date=date(2025, 1, 2))
    for _ in range(2):
        facts.refresh_months(target, events(spark, late_event, late_event), song_index)
        assert collect_sorted_rows(target.read(), "month") == [
            (11,),
            (12,),
            (12,),
            (12,),
        ]
    assert len(set(collect_sorted_rows(target.read(), "songplays_id"))) == 4
    assert november_mtimes and november_mtimes == get_parquet_file_mtimes(
        f"{target.path}/year=2024/month=11"
    )


def test_deduplication_is_idempotent(spark, output):
    play = {
        "songplayid": "same",
        "start_time": datetime(2024, 8, 1),
        "userid": 1,
        "copies": 1,
    }
    target = VersionedFolder(spark, output, facts.COUNTED_SONGPLAYS)
    target.publish(
        create_df(spark, target.table, [play, play, {**play, "songid": "S1"}])
    )
    for _ in range(2):
        facts.merge_duplicate_rows(target)
        assert collect_sorted_rows(target.read(), "songid", "copies") == [
            (None, 2),
            ("S1", 1),
        ]


def test_rematch_only_backfills_late_arriving_songs(spark, output):
    late_song = record(song_id="S2", title="Day", load_date=date(2024, 12, 2))
    earliest_songs_df = get_earliest_records(
        records(
            spark, record(), late_song, {**late_song, "song_id": "S0", "title": "Night"}
        )
    )
    target = RematchedFact(spark, output)
    target.add_plays(
        events(spark, *(make_event(song=song) for song in ("Night", "Day", "No"))),
        earliest_songs_df,
    )
    assert collect_sorted_rows(target.read(), "song", "song_id") == [
        ("Day", None),
        ("Night", "S1"),
        ("No", None),
    ]
    for _ in range(2):
        target.rematch(earliest_songs_df)
        assert collect_sorted_rows(target.read(), "song", "song_id") == [
            ("Day", "S2"),
            ("Night", "S1"),
            ("No", None),
        ]
    target.add_plays(events(spark, make_event(song="Day")), earliest_songs_df)
    assert collect_sorted_rows(target.read().filter("song = 'Day'"), "song_id") == [
        (None,),
        ("S2",),
    ]


@pytest.mark.parametrize(
    "append, table",
    [
        (facts.append_once, facts.APPENDED_SONGPLAYS),
        (facts.append_numbered, facts.NUMBERED_SONGPLAYS),
    ],
)
def test_append_quarantines_microsecond_timestamps(spark, output, append, table):
    target = Folder(spark, output, table)
    rejects = Folder(spark, output, facts.REJECTED_PLAYS)
    append(
        target,
        rejects,
        events(spark, make_event(), make_event(ts=1000 * make_event()["ts"])),
        hourly_index(records(spark)),
        1,
    )
    assert (target.read().count(), collect_sorted_rows(rejects.read(), "reason")) == (
        1,
        [("on_calendar(ts)",)],
    )


def test_ids_stay_unique_after_load_without_next_id_metadata(spark, output):
    target = Folder(spark, output, facts.MONTHLY_SONGPLAYS)
    song_index = build_lake_index(records(spark))
    facts.refresh_months(target, events(spark, make_event()), song_index)
    target.load(
        create_df(spark, target.table, [{"year": 2020, "month": 1}]), LoadMode.APPEND
    )
    facts.refresh_months(
        target, events(spark, make_event(log_date=date(2025, 1, 2))), song_index
    )
    assert len(set(collect_sorted_rows(target.read(), "songplays_id"))) == 3


def test_play_on_period_boundary_counts_toward_new_period(spark):
    observations = [
        ("08:00", None),
        ("09:00", "free"),
        ("10:00", None),
        ("11:00", "paid"),
        ("11:00", "free"),
    ]
    events_df = events(
        spark,
        *(
            make_event(ts=to_epoch_millis(f"2024-12-01T{event_time}"), level=level)
            for event_time, level in observations
        ),
    )
    periods_df = levels.count_plays_per_period(
        events_df, materialize(levels.build_level_history(events_df), "periods")
    )
    assert collect_sorted_rows(periods_df, "level", "plays", "active_days") == [
        ("free", 2, 1),
        ("paid", 2, 1),
    ]


def test_dimension_loads_insert_only_missing_users_and_timestamps(spark, output):
    user_dim = Folder(spark, output, dimensions.INFERRED_USERS)
    time_dim = Folder(spark, output, dimensions.MONTHLY_TIME)
    user_dim.load(
        create_df(spark, user_dim.table, [{"userid": 1, "is_inferred": False}])
    )
    plays = [
        {"userid": day, "start_time": datetime(2024, 12, day), "level": "paid"}
        for day in (1, 2, 2)
    ]
    for batch in (plays[:1], plays, plays):
        dimensions.add_inferred_users(
            user_dim, create_df(spark, inputs.PRIOR_SONGPLAYS, batch)
        )
        dimensions.extend_time_dimension(
            time_dim, create_df(spark, inputs.PRIOR_SONGPLAYS, batch)
        )
    assert collect_sorted_rows(user_dim.read(), "userid", "level", "is_inferred") == [
        (1, None, False),
        (2, "paid", True),
    ]
    assert collect_sorted_rows(time_dim.read(), "day") == [(1,), (2,)]
