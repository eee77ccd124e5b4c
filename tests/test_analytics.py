"""Boundary tests for the analytics queries, using inputs small enough to verify by hand."""

from datetime import date, datetime

from playmart.analytics import listeners, sessions, songs, traffic
from playmart.star.matching import build_catalog
from tests.support import (
    make_event,
    events,
    normalize_rows,
    to_epoch_millis,
    record,
    records,
    collect_sorted_rows,
)


def at(moment: str, **changes) -> dict:
    return make_event(ts=to_epoch_millis(moment), **changes)


def test_monthly_trend_compares_with_previous_calendar_month(spark):
    plays_df = events(
        spark,
        *map(
            at, ["2024-10-05", "2024-12-01", "2024-12-02", "2025-01-01", "2025-01-01"]
        ),
    )
    assert collect_sorted_rows(
        songs.compute_monthly_trend(plays_df, build_catalog(records(spark, record())))
    ) == [
        ("S1", 2024, 10, 1, 0, 1, None),
        ("S1", 2024, 12, 2, 0, 2, None),
        ("S1", 2025, 1, 1, 2, -1, -0.5),
    ]


def test_weekly_active_users_use_seven_day_window(spark):
    daily_counts = collect_sorted_rows(
        listeners.count_active_users_by_day(
            events(spark, at("2024-12-01"), at("2024-12-08", userid=2))
        )
    )
    assert len(daily_counts) == 8
    assert daily_counts[-2:] == [
        (date(2024, 12, 7), 0, 1, 1, 0),
        (date(2024, 12, 8), 1, 1, 2, 1),
    ]


def test_funnel_counts_only_steps_completed_in_order(spark):
    pages_by_user = {
        1: ["NextSong", "Upgrade", "ConfirmUpgrade"],
        2: ["Upgrade", "NextSong", "ConfirmUpgrade"],
    }
    page_views = [
        at(f"2024-12-01T0{hour}", userid=user_id, page=pages_by_user[user_id][hour])
        for user_id in pages_by_user
        for hour in range(3)
    ]
    assert collect_sorted_rows(
        listeners.compute_upgrade_funnel(events(spark, *page_views))
    ) == [(date(2024, 12, 1), 2, 1, 1, 2.0)]


def test_play_of_exactly_thirty_seconds_is_not_a_skip(spark):
    plays_df = events(
        spark,
        *(
            make_event(ts=ts, song=song)
            for ts, song in [(0, "A"), (0, "A"), (29_999, "B"), (59_999, "C")]
        ),
    )
    assert collect_sorted_rows(
        sessions.compute_skip_rates(plays_df), "song", "skip_rate"
    ) == [("A", 1.0), ("B", 0.0), ("C", None)]


def test_peak_concurrency_includes_plays_started_in_previous_hour(spark):
    play_intervals = [("09:59:00", 120.9), ("10:00:59", 1.0), ("10:01:00", 60.0)]
    plays_df = events(
        spark,
        *(at(f"2024-12-01T{start}", length=length) for start, length in play_intervals),
    )
    assert collect_sorted_rows(
        traffic.compute_hourly_peak_concurrency(plays_df),
        "plays_started",
        "peak",
        "peak_time",
    ) == [
        (1, 1, datetime(2024, 12, 1, 9, 59)),
        (2, 2, datetime(2024, 12, 1, 10, 0, 59)),
    ]


def test_user_agent_grouping_ignores_versions_and_quotes(spark):
    user_agents = [
        "Player/1.2 (Box OS 11; phone) Build/7",
        '"Player/3 (Box OS 12; phone)"',
        "unheard of",
        None,
    ]
    actual = collect_sorted_rows(
        listeners.aggregate_by_client(
            events(
                spark, *(make_event(useragent=user_agent) for user_agent in user_agents)
            )
        )
    )
    assert actual == [(None, None, None, 2, 1), ("Player", "Box OS", "phone", 2, 1)]


def test_parses_browser_os_and_device_from_user_agent(spark):
    engine = "AppleWebKit/537.36 (KHTML, like Gecko)"
    expected = {
        f'"Mozilla/5.0 (Windows NT 6.1; WOW64) {engine} Chrome/36.0 Safari/537.36"': (
            "Chrome",
            "Windows",
            "desktop",
        ),
        "Mozilla/5.0 (X11; Linux x86_64; rv:31.0) Gecko/20100101 Firefox/31.0": (
            "Firefox",
            "Linux",
            "desktop",
        ),
        f"Mozilla/5.0 (Macintosh; Intel Mac OS X 10_9) {engine} Version/7.0 Safari/537": (
            "Safari",
            "macOS",
            "desktop",
        ),
        f"Mozilla/5.0 (iPad; CPU OS 7_1 like Mac OS X) {engine} Mobile/11D Safari/9537": (
            "Safari",
            "iOS",
            "tablet",
        ),
        f"Mozilla/5.0 (Linux; Android 14) {engine} Chrome/120 Mobile Safari/537 EdgA/120": (
            "Edge",
            "Android",
            "phone",
        ),
        "Mozilla/5.0 (compatible; unheard of)": (None, None, None),
    }
    clients_df = listeners.aggregate_by_client(
        events(spark, *(make_event(useragent=user_agent) for user_agent in expected))
    )
    assert collect_sorted_rows(
        clients_df, "client", "system", "device"
    ) == normalize_rows(expected.values())
