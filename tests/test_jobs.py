"""End-to-end tests for the lake, warehouse, hourly and backfill jobs. The malformed input lines are synthetic."""

import hashlib
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from playmart.plans import backfill, gated, hourly
from playmart.plans.lake import inspect_lake, run_lake_job
from playmart.plans.migration import migrate_to_lake, verify_copy
from playmart.plans.steps import JOB_STEPS, Retries, StepLog
from playmart.plans.warehouse import reset_warehouse, run_warehouse_job
from playmart.quality.checks import Check, CheckFailed, single_value
from playmart.schemas import Table, inputs, lake, warehouse
from playmart.sinks import Database, Folder
from playmart.sources.raw_files import daily_logs
from playmart.sources.tables import create_literal_df
from playmart.staging.records import path_list
from playmart.star.storage import filter_date_range
from tests.support import (
    create_df,
    make_log_line,
    to_epoch_millis,
    get_parquet_file_mtimes,
    record,
    records,
    collect_sorted_rows,
    count_rows_read,
    make_song_json,
    write_files,
)

SUNDAY_AT_TEN = datetime(2024, 12, 1, 10)
NO_DELAY_RETRIES = Retries(delay_seconds=0)
OTHER_PLAY = make_log_line(
    userid=2,
    sessionid=2,
    gender="M",
    level="paid",
    song="Unlisted",
    ts=to_epoch_millis("2025-01-02"),
)
MICROSECOND_TS_PLAY = make_log_line(ts=1000 * to_epoch_millis("2025-01-02"))


@pytest.fixture
def logs(tmp_path):
    lines = [
        make_log_line(),
        make_log_line(),
        OTHER_PLAY,
        make_log_line(page="Home", userid=3),
        make_log_line(userid=""),
        '{"cut',
    ]
    return write_files(tmp_path / "logs", {"2024/12/events.json": lines})


@pytest.fixture
def songs(tmp_path):
    files = {
        "A/B/C/1.json": [make_song_json(artist_id="007")],
        "A/B/C/2.json": [
            make_song_json(song_id="S2", title="Day", year=None, artist_id="007")
        ],
        "A/B/C/3.json": ["[]"],
    }
    return write_files(tmp_path / "songs", files)


@pytest.fixture
def paths(spark):
    return create_literal_df(
        spark,
        enumerate((f"$.{name}" for name in inputs.EVENT_FIELDS), 1),
        inputs.LOG_PATHS.ddl,
    )


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "test")


def test_lake_job_writes_five_tables_and_overwrites_on_rerun(
    spark, logs, songs, tmp_path
):
    output = str(tmp_path / "lake")

    def read_rows(table, *columns):
        return collect_sorted_rows(Folder(spark, output, table).read(), *columns)

    run_lake_job(spark, logs, songs, output)
    assert read_rows(lake.SONGPLAYS, "user_id", "song_id") == [
        (None, "S1"),
        (1, "S1"),
        (1, "S1"),
        (2, None),
    ]
    assert len(set(read_rows(lake.SONGPLAYS, "songplays_id")) - {(None,)}) == 4
    assert read_rows(lake.SONGS, "song_id", "year", "artist_id") == [
        ("S1", 1965, "007"),
        ("S2", None, "007"),
    ]
    assert read_rows(lake.TIME)[0] == ("2024-12-01 10:00:00", 10, 1, 48, 12, 2024, 1)
    assert read_rows(lake.USERS, "user_id") == [(1,), (2,)]
    assert read_rows(inputs.EVENTS.rejects(), "record") == [('{"cut',)]
    assert read_rows(inputs.SONG_RECORDS.rejects(), "record") == [("[]",)]
    for partition_dir in (
        "songs/year=1965/artist_id=007",
        "time/year=2024/month=12",
        "songplays/year=2025/month=1",
    ):
        assert get_parquet_file_mtimes(Path(output, partition_dir))

    run_lake_job(
        spark,
        write_files(tmp_path / "newer", {"events.json": [OTHER_PLAY] * 21}),
        songs,
        output,
    )
    row_counts = {
        profile.name: (profile.row_count, len(profile.preview))
        for profile in inspect_lake(spark, output)
    }
    assert row_counts == {
        "songs": (2, 2),
        "artists": (1, 1),
        "users": (1, 1),
        "time": (1, 1),
        "songplays": (21, 20),
    }


def test_inspect_lake_reports_missing_directories(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/artists"):
        inspect_lake(spark, str(tmp_path))


def test_warehouse_job_quarantines_constraint_violations(
    spark, logs, paths, songs, database
):
    write_files(
        Path(logs),
        {"more.json": [make_log_line(userid=4, gender="unknown"), MICROSECOND_TS_PLAY]},
    )
    run_warehouse_job(spark, logs, paths, songs, database.name)

    def get_reject_reasons(table):
        return [
            reason
            for reason, in collect_sorted_rows(
                database[table.rejects()].read(), "reason"
            )
        ]

    fact_df = database[warehouse.SONGPLAYS].read()
    assert collect_sorted_rows(fact_df, "user_id", "song_id") == [
        (1, "S1"),
        (2, None),
        (4, "S1"),
    ]
    assert collect_sorted_rows(fact_df, "songplay_id") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(database[warehouse.TIME].read())[0] == (
        SUNDAY_AT_TEN,
        10,
        1,
        48,
        12,
        2024,
        0,
    )
    assert collect_sorted_rows(database[warehouse.USERS].read(), "user_id") == [
        (1,),
        (2,),
    ]
    assert get_reject_reasons(warehouse.STAGING_EVENTS) == ["not_an_object"]
    assert get_reject_reasons(warehouse.STAGING_SONGS) == [
        "not_an_object",
        "not_null(year)",
    ]
    assert get_reject_reasons(warehouse.SONGPLAYS) == [
        "not_null(userid)",
        "on_calendar(ts)",
    ]
    assert get_reject_reasons(warehouse.USERS) == ["max_1_byte(gender)"]


def test_reset_handles_missing_tables_and_preserves_unrelated_tables(spark, database):
    unrelated_table = Table("notes", {"title": "string"})
    database.create([unrelated_table, warehouse.SONGS])
    for table in (unrelated_table, warehouse.SONGS):
        database[table].load(records(spark, record()))
    reset_warehouse(spark, database.name)
    assert all(database[table].read().isEmpty() for table in warehouse.TABLES)
    assert collect_sorted_rows(database[unrelated_table].read()) == [("Night",)]


def test_hourly_job_appends_each_hour_and_raises_on_failed_check(
    spark, songs, database, tmp_path
):
    files = {
        "10.json": [
            make_log_line(length=199.5),
            make_log_line(ts=None),
            MICROSECOND_TS_PLAY,
        ],
        "11.json": [OTHER_PLAY],
    }
    log_template = write_files(tmp_path / "hours", files) + "/{run:%H}.json"
    with pytest.raises(CheckFailed, match="users.valid_gender"):
        hourly.run_hourly_job(
            spark, log_template, songs, database.name, SUNDAY_AT_TEN, NO_DELAY_RETRIES
        )
    failed_steps_df = (
        database[JOB_STEPS]
        .read()
        .filter("status = 'failed' AND detail LIKE '%valid_gender%'")
    )
    assert collect_sorted_rows(failed_steps_df, "step") == [("check_dimensions",)]

    hourly.run_hourly_job(
        spark,
        log_template,
        songs,
        database.name,
        SUNDAY_AT_TEN.replace(hour=11),
        NO_DELAY_RETRIES,
    )
    assert collect_sorted_rows(
        database[hourly.SONGPLAYS].read(), "userid", "songid", "songplayid"
    ) == [
        (1, "S1", hashlib.md5(b"12024-12-01 10:00:00").hexdigest()),
        (2, None, hashlib.md5(b"22025-01-02 00:00:00").hexdigest()),
    ]
    assert collect_sorted_rows(database[hourly.TIME].read(), "month", "weekday") == [
        ("1", "4"),
        ("12", "0"),
    ]
    assert (
        collect_sorted_rows(database[hourly.SONGS].read(), "duration")
        == [(Decimal(200),)] * 2
    )
    assert collect_sorted_rows(database[hourly.PLAY_REJECTS].read(), "reason") == [
        ("not_null(ts)",),
        ("on_calendar(ts)",),
    ]


def test_rerunning_completed_but_unlogged_steps_is_idempotent(
    spark, logs, songs, database
):
    interrupted_run = hourly.HourlyRun(database, logs, songs, SUNDAY_AT_TEN)
    interrupted_run.begin().run(interrupted_run.stage_songs)
    interrupted_run.stage_events()
    interrupted_run.append_songplays()
    hourly.run_hourly_job(
        spark, logs, "not read again", database.name, SUNDAY_AT_TEN, NO_DELAY_RETRIES
    )
    assert database[hourly.STAGING_EVENTS].read().count() == 5
    assert database[hourly.SONGPLAYS].read().count() == 3


def test_step_is_retried_three_times_and_skipped_after_success(database):
    step = Mock(__name__="flaky", side_effect=[OSError("lost")] * 5 + [None])
    with pytest.raises(OSError):
        StepLog(database, "run", NO_DELAY_RETRIES).run(step)
    assert step.call_count == 4
    for _ in range(2):
        StepLog(database, "run", NO_DELAY_RETRIES).run(step)
    assert step.call_count == 6


def test_backfill_reports_missing_dates_and_rerun_overwrites_only_its_partition(
    spark, tmp_path
):
    day1, day2, day3 = (date(2024, 12, day) for day in (1, 2, 3))
    log_dir = tmp_path / "daily"
    output = str(tmp_path / "staged")
    write_files(
        log_dir,
        {
            f"2024/12/{day}-events.json": [make_log_line(), "junk"]
            for day in (day1, day3)
        },
    )
    assert backfill.backfill(spark, daily_logs(str(log_dir)), output, day1, day3) == [
        day2
    ]
    day1_mtimes = get_parquet_file_mtimes(f"{output}/staging_events/run_date={day1}")

    write_files(log_dir, {f"2024/12/{day3}-events.json": [OTHER_PLAY]})
    backfill.backfill(spark, daily_logs(str(log_dir)), output, day3)
    staging = backfill.daily_staging(spark, output)
    assert collect_sorted_rows(staging.staged(), "run_date", "userid") == [
        (day1, 1),
        (day3, 2),
    ]
    assert collect_sorted_rows(staging.rejected(), "run_date", "record") == [
        (day1, "junk")
    ]
    assert (
        day1_mtimes and day1_mtimes.items() <= get_parquet_file_mtimes(output).items()
    )


def test_warehouse_date_range_filter_prunes_partitions(
    spark, paths, songs, database, tmp_path
):
    days = ["2024-10-31", "2024-11-01", "2024-11-30", "2024-12-01"]
    plays = [
        make_log_line(ts=to_epoch_millis(day) + 1000 * second)
        for day in days
        for second in range(50)
    ]
    run_warehouse_job(
        spark,
        write_files(tmp_path / "logs", {"all.json": plays}),
        paths,
        songs,
        database.name,
    )
    for table in (warehouse.DAILY_SONGPLAYS, warehouse.DAILY_TIME):
        november_df = filter_date_range(
            database[table].read(), date(2024, 11, 1), date(2024, 11, 30)
        )
        assert count_rows_read(spark, november_df.collect) == november_df.count() == 100
    assert collect_sorted_rows(
        database[warehouse.SONGPLAYS].read(), "songplay_id"
    ) == list(zip(range(200)))


def test_hourly_job_accepts_custom_log_format_and_checks(
    spark, songs, database, tmp_path
):
    renamed_lines = [
        line.replace('"song"', '"track"') for line in (make_log_line(), OTHER_PLAY)
    ]
    json_paths = (
        f"$.{name}".replace("$.song", "$.track") for name in inputs.EVENT_FIELDS
    )
    options = {
        "log_format": path_list(
            create_literal_df(spark, enumerate(json_paths, 1), inputs.LOG_PATHS.ddl)
        ),
        "checks": {
            "songplays": [
                Check(
                    "all_matched",
                    "SELECT * FROM songplays WHERE songid IS NULL",
                    0,
                    len,
                )
            ]
        },
    }
    log_dir = write_files(tmp_path / "logs", {"events.json": renamed_lines})
    with pytest.raises(
        CheckFailed, match="^songplays.all_matched: .* Expected 1 to equal 0!$"
    ):
        hourly.run_hourly_job(
            spark,
            log_dir,
            songs,
            database.name,
            SUNDAY_AT_TEN,
            NO_DELAY_RETRIES,
            **options,
        )


def test_gated_job_publishes_only_passing_runs_and_is_idempotent(
    spark, songs, database, tmp_path
):
    days = [date(2024, 12, day) for day in (1, 2, 3)]
    day1_lines = [make_log_line(), "junk", make_log_line(userid="")]
    files = {
        "01.json": day1_lines,
        "02.json": [OTHER_PLAY],
        "03.json": [make_log_line(userid=5)],
    }
    log_template = write_files(tmp_path / "logs", files) + "/{run:%d}.json"
    checks = [
        Check(
            "matched",
            "SELECT count_if(NOT matched) FROM new_songplays",
            0,
            single_value,
        )
    ]

    def run_job(**options) -> list[date]:
        return gated.run_gated_job(
            spark, days, log_template, songs, database.name, checks, **options
        )

    def read_rows(table, *columns):
        return collect_sorted_rows(database[table].read(), *columns)

    assert run_job(fresh=True) == [days[1]]
    assert read_rows(gated.SONGPLAYS, "run_date", "userid") == [
        (days[0], 1),
        (days[2], 5),
    ]
    assert read_rows(gated.TIME, "start_time") == [(SUNDAY_AT_TEN,)]
    assert read_rows(gated.RUN_CHECKS, "status", "check_name", "run_date")[0] == (
        "failed",
        "matched",
        days[1],
    )
    assert read_rows(gated.EVENT_REJECTS, "record") == [("junk",)]
    assert read_rows(gated.PLAY_REJECTS, "reason") == [("not_null(userid)",)]

    write_files(
        tmp_path / "logs",
        {"02.json": [make_log_line(userid=2, ts=to_epoch_millis("2024-12-02"))]},
    )
    assert run_job() == []
    assert (
        read_rows(gated.SONGPLAYS, "userid") == [(1,), (2,), (5,)]
        and len(read_rows(gated.TIME)) == 2
    )
    assert len(read_rows(gated.STAGING_EVENTS)) == 4
    assert (
        count_rows_read(
            spark,
            database[gated.SONGPLAYS]
            .read()
            .filter("start_date > '2024-12-01'")
            .collect,
        )
        == 1
    )


def test_migration_writes_five_tables_and_verification_reports_mismatched_table(
    spark, tmp_path
):
    play = {
        "songplayid": "a",
        "start_time": SUNDAY_AT_TEN.replace(microsecond=500),
        "userid": 9,
        "location": "",
    }
    users_df = create_df(
        spark,
        inputs.PRIOR_USERS,
        [{"userid": 1, "level": "free"}, {"userid": 1, "level": "paid"}],
    )
    catalog_df = records(spark, record(), record(), record(artist_id=""))
    output = str(tmp_path)
    for num_copies in (3, 2):
        migrate_to_lake(
            create_df(spark, inputs.PRIOR_SONGPLAYS, [play] * num_copies),
            users_df,
            catalog_df,
            output,
        )
    row_counts = {
        profile.name: profile.row_count for profile in inspect_lake(spark, output)
    }
    assert row_counts == {
        "songs": 3,
        "artists": 2,
        "users": 1,
        "time": 1,
        "songplays": 2,
    }
    assert collect_sorted_rows(Folder(spark, output, lake.TIME).read()) == [
        ("2024-12-01 10:00:00", 10, 1, 48, 12, 2024, 1)
    ]
    with pytest.raises(CheckFailed, match="songs differ"):
        verify_copy(Folder(spark, output, lake.SONGS), catalog_df.distinct())
