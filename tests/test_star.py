"""Tests for the star schema's fact and dimension tables, with hand-computed expected results."""

from datetime import datetime

import pytest

from playmart.functions import clock
from playmart.star import dimensions, facts, views
from playmart.star.matching import MatchRule, SongIndex
from tests.support import (
    make_event,
    events,
    to_epoch_millis,
    record,
    records,
    collect_sorted_rows,
)


def test_time_dimension_uses_utc(spark):
    # The second timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    timestamps = [
        "2024-12-30T23:59:59.999",
        "2024-10-06T02:30:00",
        "2024-12-30T23:59:59",
    ]
    assert collect_sorted_rows(
        dimensions.build_time_dimension(
            events(spark, *(make_event(ts=to_epoch_millis(ts)) for ts in timestamps))
        )
    ) == [
        (datetime(2024, 10, 6, 2, 30), 2, 6, 40, 10, 2024, 0),
        (datetime(2024, 12, 30, 23, 59, 59), 23, 30, 1, 12, 2024, 1),
    ]


def test_out_of_range_timestamp_returns_null(spark):
    result_df = events(spark, make_event(ts=2**63 - 1)).select(
        clock.utc_second("ts"), clock.utc_date("ts")
    )
    assert collect_sorted_rows(result_df) == [(None, None)]


def test_users_dimension_uses_latest_play_and_ignores_other_pages(spark):
    events_df = events(
        spark,
        make_event(ts=1, level="free"),
        make_event(ts=2, level="paid", lastname=None),
        make_event(ts=3, level="free", page="Home"),
        make_event(userid=2, page="Home"),
        make_event(userid=None),
    )
    assert collect_sorted_rows(dimensions.users(events_df)) == [
        (1, "Sam", None, "F", "paid")
    ]


def test_songs_dimension_deduplicates_without_mixing_records(spark):
    songs_df = records(
        spark,
        record(year=None, title="A"),
        record(year=0, title="B"),
        record(title="C", duration=1.0),
    )
    assert collect_sorted_rows(dimensions.songs(songs_df)) == [
        ("S1", "C", "A1", 1965, 1.0)
    ]


@pytest.mark.parametrize(
    "rule, repeats, matches",
    [
        (MatchRule.TITLE_ARTIST, False, ["exact", "longer", "rounded"]),
        (MatchRule.EXACT_DURATION, True, ["exact", "exact"]),
        (MatchRule.ROUNDED_DURATION, True, ["exact", "exact", "rounded"]),
    ],
)
def test_each_match_rule_keeps_unmatched_plays(spark, rule, repeats, matches):
    durations = [
        ("exact", 200.5),
        ("exact", 200.5),
        ("rounded", 201.4),
        ("longer", 201.5),
    ]
    songs_df = records(
        spark,
        *(
            record(song_id=song_id, duration=duration)
            for song_id, duration in durations
        ),
        record(title=None)
    )
    plays_df = events(
        spark, make_event(length=200.5), make_event(song="night"), make_event(song=None)
    )
    actual = collect_sorted_rows(
        SongIndex(songs_df, rule, repeats).match(plays_df), "song_id"
    )
    assert actual == [(None,), (None,), *zip(matches)]


def test_warehouse_songplays_deduplicates_within_same_second(spark):
    plays_df = events(
        spark,
        make_event(ts=1000),
        make_event(ts=1999, iteminsession=1),
        make_event(ts=2000),
    )
    fact_df = facts.warehouse_songplays(
        plays_df, facts.warehouse_index(records(spark, record()))
    )
    assert collect_sorted_rows(fact_df, "start_time", "song_id") == [
        (datetime(1970, 1, 1, 0, 0, second), "S1") for second in (1, 2)
    ]


def test_register_star_creates_queryable_views(spark):
    session = spark.newSession()
    views.register_star(events(session, make_event()), records(session, record()))
    query = """
        SELECT title, name, first_name, hour FROM songplays
        JOIN artists USING (artist_id) JOIN songs USING (song_id)
        JOIN users USING (user_id) JOIN time USING (start_time)
    """
    assert collect_sorted_rows(session.sql(query)) == [("Night", "The Owls", "Sam", 10)]
