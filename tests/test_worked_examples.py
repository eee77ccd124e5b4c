"""Tests for named queries on small inputs with hand-computed expected results. All names are fictional."""

from datetime import date, datetime

import pytest

from playmart.registry import named_queries
from tests.datasets import write_input_tables
from tests.support import make_event, to_epoch_millis, record, collect_sorted_rows

MONDAYS = [date(2024, 12, day) for day in (2, 9, 16)]
SUNDAY_AT_TEN = datetime(2024, 12, 1, 10)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given events, song records and other tables."""

    def run_query(query_name: str, plays=(), songs=(), **other_tables) -> list[tuple]:
        folder = write_input_tables(
            spark,
            tmp_path,
            {"staging_events": plays, "staging_songs": songs, **other_tables},
        )
        return collect_sorted_rows(named_queries()[query_name](spark, folder))

    return run_query


def at(event_time: object, **overrides) -> dict:
    return make_event(ts=to_epoch_millis(str(event_time)), **overrides)


def resent(play: dict) -> dict:
    return {**play, "log_date": date(2024, 12, 5)}


def test_sixties_listeners_covers_1960_through_1969(run):
    years = [1959, 1960, 1969, 1970, 0, None]
    songs = [record(song_id=f"S{year}", title=str(year), year=year) for year in years]
    plays = [
        make_event(userid=user_id, song=str(year)) for user_id, year in enumerate(years)
    ]
    plays += [
        make_event(userid=1, song="1969"),
        make_event(userid=None, song="1960"),
        make_event(userid=8),
        make_event(userid=9),
    ]
    assert run("sixties_listeners", plays, songs) == [(2, 8, 0.25)]


def test_short_song_listeners_excludes_songs_of_exactly_two_minutes(run):
    durations = {"A": 119.999, "B": 120.0, "C": 5.0}
    songs = [
        record(song_id=title, title=title, duration=seconds)
        for title, seconds in durations.items()
    ]
    plays = [
        make_event(song=song, userid=user_id, length=1.0)
        for song, user_id in [("A", 1), ("A", 2), ("B", 3), ("C", None)]
    ]
    assert run("short_song_listeners", plays, songs) == [(2, 1)]


def test_tied_hours_share_a_rank(run):
    play_data = [
        ("01T00:00", 1),
        ("02T00:59", 2),
        ("02T00:30", 2),
        ("01T23:59", 1),
        ("01T23:00", 3),
        ("01T12:00", 1),
    ]
    plays = [
        at(f"2024-12-{day_time}", userid=user_id, level="paid")
        for day_time, user_id in play_data
    ]
    plays.append(at("2024-12-01T12:00", userid=4, level="free"))
    expected_by_hour = {0: (2, 1), 23: (2, 1), 12: (1, 3)}
    assert run("paid_listening_hours", plays) == [
        (hour, *expected_by_hour.get(hour, (0, 4))) for hour in range(24)
    ]


def test_plays_are_attributed_to_latest_user_level(run):
    plays = [
        make_event(ts=1, level="paid"),
        make_event(ts=2),
        resent(make_event(ts=2)),
        make_event(userid=2, gender=None, level="paid"),
    ]
    assert run("plays_by_gender_level", plays) == [
        (None, "paid", 1, 1, 1),
        ("F", "free", 1, 2, 1),
    ]


def test_null_and_empty_locations_are_grouped_separately(run):
    artist_locations = [
        ("A", None),
        ("B", ""),
        ("B", "Zeetown"),
        ("C", None),
        ("C", "Zeetown"),
    ]
    songs = [
        record(song_id=name, artist_id=name, artist_name=name, artist_location=location)
        for name, location in artist_locations
    ]
    play_data = [("A", 1), ("A", 1), ("A", None), ("B", 1), ("C", 2), ("D", 1)]
    plays = [make_event(artist=name, userid=user_id) for name, user_id in play_data]
    assert run("plays_by_artist_location", plays, songs) == [
        (None, 2, 1, 1),
        ("", 1, 1, 1),
        ("Zeetown", 1, 1, 1),
    ]


def test_calendar_rollup_across_year_boundary(run):
    plays = [
        at("2024-12-31T23:59:59.999"),
        at("2025-01-01"),
        resent(at("2025-01-01")),
        make_event(ts=None),
    ]
    assert run("plays_calendar_rollup", plays) == [
        ("all", None, None, None, None, None, 2, 1),
        ("day", 2024, 12, 31, None, None, 1, 1),
        ("day", 2025, 1, 1, None, None, 1, 1),
        ("month", 2024, 12, None, None, None, 1, 1),
        ("month", 2025, 1, None, None, None, 1, 1),
        ("weekday_hour", None, None, None, 2, 23, 1, 1),
        ("weekday_hour", None, None, None, 3, 0, 1, 1),
        ("year", 2024, None, None, None, None, 1, 1),
        ("year", 2025, None, None, None, None, 1, 1),
    ]


def test_previous_rank_comes_from_prior_week_top_ten(run):
    plays = [at("2024-12-08T23:59", song=title) for title in "ABCDEFGHIJK"]
    plays += [
        at(MONDAYS[1], song=song, userid=user_id)
        for song, user_id in [("K", 1), ("K", 2), ("J", 1)]
    ]
    entries = run("weekly_song_chart", [*plays, at(MONDAYS[2], song="A")])
    chart = [
        (week, rank, song, listeners, previous_rank)
        for _, week, rank, _, song, listeners, previous_rank in entries
    ]
    assert chart[9:] == [
        (MONDAYS[0], 10, "J", 1, None),
        (MONDAYS[1], 1, "K", 2, None),
        (MONDAYS[1], 2, "J", 1, 10),
        (MONDAYS[2], 1, "A", 1, None),
    ]


def test_listener_profile_reports_longest_streak_and_breaks_artist_ties_by_name(run):
    play_data = [
        ("11-27", "B"),
        ("11-30", "B"),
        ("12-01", "A"),
        ("12-02", "A"),
        ("12-04", None),
    ]
    plays = [
        *(at(f"2024-{day}", artist=artist) for day, artist in play_data),
        make_event(userid=2, artist=None),
    ]
    assert run("listener_profiles", [*plays, resent(plays[0])]) == [
        (1, 5, 2, 5, 3, "A", 2),
        (2, 1, 0, 1, 1, None, 0),
    ]


def test_cohort_retention_includes_weeks_without_listeners(run):
    plays = [
        at(MONDAYS[0]),
        at("2024-12-08", userid=2),
        at(MONDAYS[2]),
        at(MONDAYS[2], userid=3),
    ]
    first_cohort = [
        (MONDAYS[0], 0, 2, 2, 1.0),
        (MONDAYS[0], 1, 2, 0, 0.0),
        (MONDAYS[0], 2, 2, 1, 0.5),
    ]
    assert run("cohort_retention", plays) == [*first_cohort, (MONDAYS[2], 0, 1, 1, 1.0)]


def test_session_summary_orders_events_by_timestamp_then_item(run):
    session_events = [
        make_event(iteminsession=1, page="Home"),
        make_event(),
        resent(make_event()),
        at("2024-12-02", page=None, userid=2),
    ]
    assert run("session_summary", session_events) == [
        (1, SUNDAY_AT_TEN, datetime(2024, 12, 2), 3, 1, 2, "NextSong", None)
    ]


def test_transition_share_denominator_includes_songs_outside_top_five(run):
    sessions = enumerate(["AB", "AC", "AD", "AE", "AF", "AG", "AG", "AG"])
    plays = [
        make_event(sessionid=session_id, ts=ts, song=song)
        for session_id, songs in sessions
        for ts, song in enumerate(songs)
    ]
    transitions = [
        (rank, *next_song_stats)
        for _, _, rank, _, *next_song_stats in run("next_song_transitions", plays)
    ]
    assert transitions == [
        (1, "G", 3, 0.375),
        *((rank, song, 1, 0.125) for rank, song in enumerate("BCDE", 2)),
    ]


def test_heavy_hitter_threshold_is_two_per_thousand_plays(run):
    plays = [
        make_event(song=song)
        for song in ["Hit"] * 996 + ["Just in"] * 4 + [f"Rare {n}" for n in range(1000)]
    ]
    assert [row[1:] for row in run("approx_heavy_songs", plays)] == [
        ("Hit", 996, 2000),
        ("Just in", 4, 2000),
    ]


def test_join_fanout_differs_by_match_rule(run):
    songs = [record(), record(), record(song_id="S2", duration=199.5)]
    plays = [make_event(), make_event(length=200.5), make_event(song="Unlisted")]
    expected = [
        ("exact_duration", 3, 1, 0, 4),
        ("rounded_duration", 3, 1, 1, 5),
        ("title_artist", 3, 2, 2, 7),
    ]
    assert run("match_rule_comparison", plays, songs) == expected


def test_unmatched_songs_are_classified_as_unknown_title_or_artist(run):
    plays = [
        make_event(),
        make_event(song="night"),
        resent(make_event(song="night")),
        make_event(artist="Kite", ts=None, userid=None),
    ]
    expected = [
        ("Kite", "Night", "unknown_artist", 1, 0, None),
        ("The Owls", "night", "unknown_title", 1, 1, SUNDAY_AT_TEN),
    ]
    assert run("unmatched_songs", plays, [record()]) == expected


def test_delivery_report_counts_new_duplicate_and_late_events(run):
    rows = [
        make_event(),
        make_event(),
        *map(
            resent,
            [make_event(), at("2024-12-03"), at("2024-12-06"), make_event(ts=None)],
        ),
    ]
    assert run("log_delivery_report", rows) == [
        (date(2024, 12, 1), 2, 1, 1, 0, 0),
        (date(2024, 12, 5), 4, 3, 1, 1, 2),
    ]


def test_has_data_check_passes_for_empty_string_and_fails_for_empty_table(run):
    plays = [make_event(song="", userid=None), make_event(song=None, userid=None)]
    actual = {row[:2]: row[2:] for row in run("check_has_data", plays)}
    assert len(actual) == 19 + 11 + 9 + 5 and actual["prior_users", "userid"] == (
        0,
        0,
        False,
    )
    assert (actual["staging_events", "song"], actual["staging_events", "userid"]) == (
        (2, 1, True),
        (2, 0, False),
    )


def test_duplicate_key_check_distinguishes_exact_duplicates_from_conflicts(run):
    users = [
        {"userid": 7, "level": "free"},
        {"userid": 7},
        {"userid": 7},
        {"userid": 8},
    ]
    songs = [record(), record(load_date=date(2025, 1, 1))]
    actual = run("check_duplicate_keys", songs=songs, prior_users=users)
    assert actual == [("prior_users", "7", 3, 2), ("staging_songs", "S1", 2, 1)]


def test_values_are_classified_as_expected_missing_or_unexpected(run):
    actual = run(
        "check_valid_values",
        [make_event(), make_event(gender=None, level="paid"), make_event(gender="m")],
    )
    assert [row[1:] for row in actual if row[0] == "staging_events"] == [
        ("gender", None, 1, "unexpected", False),
        ("gender", "F", 1, "expected", False),
        ("gender", "M", 0, "missing", False),
        ("gender", "m", 1, "unexpected", False),
        ("level", "free", 2, "expected", True),
        ("level", "paid", 1, "expected", True),
    ]


def test_referential_integrity_check_ignores_null_foreign_keys(run):
    later_time = datetime(2025, 1, 1)
    songplays = [
        {"userid": 1, "start_time": SUNDAY_AT_TEN, "songid": "s1", "artistid": "A1"},
        {"userid": 2, "start_time": later_time, "songid": "s1"},
    ]
    actual = run(
        "check_references",
        songs=[record(), record()],
        prior_songplays=songplays,
        prior_users=[{"userid": 1}] * 2,
    )
    assert actual == [
        ("songid", "s1", 2, SUNDAY_AT_TEN, later_time),
        ("userid", "2", 1, later_time, later_time),
    ]


def test_dimension_conflicts_counts_null_as_distinct_value(run):
    plays = [
        make_event(),
        make_event(),
        make_event(level="paid"),
        make_event(page="Home", gender="M"),
    ]
    expected = [
        ("artists", "A1", "artist_location", 2, 2, 1),
        ("songs", "S1", "year", 2, 2, 1),
        ("users", "1", "level", 2, 3, 2),
    ]
    assert (
        run(
            "dimension_conflicts",
            plays,
            [record(), record(year=None, artist_location="")],
        )
        == expected
    )
