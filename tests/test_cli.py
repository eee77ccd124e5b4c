"""Tests that the CLI runs each job and reports its result."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.plans.backfill import daily_staging
from playmart.schemas import inputs, warehouse
from playmart.sinks import Database, Folder
from playmart.streaming.loads import LogStagingJob
from tests.support import (
    make_event,
    events,
    make_log_line,
    get_parquet_file_mtimes,
    record,
    records,
    collect_sorted_rows,
    make_song_json,
    write_files,
)


@pytest.fixture
def raw(tmp_path):
    files = {
        "logs/2024-12-01.json": [make_log_line()],
        "songs/A/B/C/1.json": [make_song_json()],
        "paths.json": [
            json.dumps({"jsonpaths": [f"$.{field}" for field in inputs.EVENT_FIELDS]})
        ],
    }
    return write_files(tmp_path, files)


def test_builds_and_inspects_lake(spark, raw, capsys):
    main(
        f"lake --logs {raw}/logs --songs {raw}/songs --output {raw}/lake --no-artist-folders".split(),
        spark,
    )
    assert list(Path(raw).glob("lake/songs/year=1965/*.parquet"))
    assert main(f"inspect-lake --output {raw}/lake".split(), spark) == 0
    assert "songplays has 1 rows." in capsys.readouterr().out


def test_builds_and_resets_warehouse(spark, raw):
    database = Database.scratch(spark, "test")
    source_args = f"--logs {raw}/logs --path-list {raw}/paths.json --songs {raw}/songs"
    main(f"warehouse {source_args} --database {database.name}".split(), spark)
    assert collect_sorted_rows(database[warehouse.SONGPLAYS].read(), "song_id") == [
        ("S1",)
    ]
    main(["reset-warehouse", "--database", database.name], spark)
    assert database[warehouse.SONGPLAYS].read().isEmpty()


def test_failed_check_returns_exit_code_one(spark, raw, caplog):
    run_args = f"--database {Database.scratch(spark, 'test').name} --run-time 2024-12-01T10:00 --retries 0"
    assert (
        main(f"hourly --logs {raw}/logs --songs {raw}/songs {run_args}".split(), spark)
        == 1
    )
    assert "users.valid_gender" in caplog.text


def test_backfill_and_watch_logs_stage_events(spark, raw):
    date_args = "--first 2024-11-30 --last 2024-12-01"
    main(
        f"backfill --logs {raw}/logs/{{run:%Y-%m-%d}}.json --output {raw}/daily {date_args}".split(),
        spark,
    )
    main(f"watch-logs --logs {raw}/logs --output {raw}/watched".split(), spark)
    for staging in (
        daily_staging(spark, f"{raw}/daily"),
        LogStagingJob(spark, f"{raw}/watched").staging,
    ):
        assert collect_sorted_rows(staging.staged(), "song") == [("Night",)]


@pytest.mark.parametrize(
    "command, table",
    [
        ("stream-songplays --records {folder}/records", "songplays"),
        ("stream-matches --records {folder}/records", "matched_plays"),
        ("stream-summary users", "users"),
    ],
)
def test_stream_commands_read_staging_directories(spark, tmp_path, command, table):
    events(spark, make_event()).write.parquet(f"{tmp_path}/events")
    records(spark, record()).write.parquet(f"{tmp_path}/records")
    main(
        f"{command.format(folder=tmp_path)} --events {tmp_path}/events --output {tmp_path}/out".split(),
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/{table}"), "user_id"
    ) == [(1,)]


def test_lists_named_query_and_writes_its_result(spark, sample_data, tmp_path, capsys):
    main(["list"])
    assert "paid_listening_hours" in capsys.readouterr().out
    main(
        [
            "query",
            "paid_listening_hours",
            "--data",
            sample_data,
            "--output",
            f"{tmp_path}/hours",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/hours").count() == 24


def test_publish_gates_runs_on_checks_file(spark, raw, caplog):
    check = {
        "name": "one_play",
        "query": "SELECT count(*) FROM new_songplays",
        "expected": 1,
    }
    write_files(Path(raw), {"checks.json": [json.dumps([check])]})
    database = Database.scratch(spark, "test")
    source_args = f"--logs {raw}/logs/{{run:%Y-%m-%d}}.json --log-format {raw}/paths.json --songs {raw}/songs"
    run_args = "--first 2024-11-30 --last 2024-12-01 --fresh"
    assert (
        main(
            f"publish {source_args} --database {database.name} --checks {raw}/checks.json {run_args}".split(),
            spark,
        )
        == 1
    )
    assert "Not published: 2024-11-30." in caplog.text
    assert collect_sorted_rows(database.existing("songplays").read(), "songid") == [
        ("S1",)
    ]


def test_loads_table_from_sql(spark):
    database = Database.scratch(spark, "test")
    database.create([inputs.PRIOR_USERS])
    load_args = f"load --database {database.name} --table prior_users --columns level userid".split()
    main([*load_args, "--sql", "SELECT 'free', 1"], spark)
    main([*load_args, "--sql", "SELECT 'paid', 2", "--append"], spark)
    assert collect_sorted_rows(
        database[inputs.PRIOR_USERS].read(), "userid", "level"
    ) == [(1, "free"), (2, "paid")]


def test_migrates_history_then_erases_user_and_compacts(
    spark, sample_data, tmp_path, capsys
):
    sources = {
        "songplays": "prior_songplays",
        "users": "prior_users",
        "records": "staging_songs",
    }
    source_args = [
        f"--{option}={sample_data}/{table}.parquet" for option, table in sources.items()
    ]
    main(["migrate", f"--output={tmp_path}", *source_args], spark)
    user_id = spark.read.parquet(f"{tmp_path}/songplays").first().user_id
    spark.range(user_id, user_id + 1).toDF("userid").write.parquet(
        f"{tmp_path}/requests"
    )
    main(
        f"erase --requests {tmp_path}/requests --table {tmp_path}/songplays user_id".split(),
        spark,
    )
    main(f"compact --table {tmp_path}/songplays".split(), spark)
    assert f"{tmp_path}/songplays/year=2024/month=" in capsys.readouterr().out
    assert (
        Folder.existing(spark, f"{tmp_path}/songplays")
        .read()
        .filter(f"user_id = {user_id}")
        .isEmpty()
    )


def test_rebuilds_and_resets_warehouse_across_processes(raw):
    def run_in_subprocess(command: str) -> int:
        """Run a CLI command in a new process and return the fact table's row count."""
        options = f"--master local[2] --conf spark.sql.warehouse.dir={raw}/home --conf spark.sql.shuffle.partitions=2"
        args = [
            sys.executable,
            "-m",
            "playmart",
            *f"{options} {command} --database music".split(),
        ]
        subprocess.run(
            args,
            cwd=Path(__file__).parents[1],
            check=True,
            capture_output=True,
            timeout=300,
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in get_parquet_file_mtimes(f"{raw}/home/music.db/songplays")
        )

    unrelated_file = Path(
        write_files(Path(raw, "home/music.db/notes"), {"kept.txt": ["kept"]}),
        "kept.txt",
    )
    build_command = (
        f"warehouse --logs {raw}/logs --path-list {raw}/paths.json --songs {raw}/songs"
    )
    assert [
        run_in_subprocess(command)
        for command in (build_command, build_command, "reset-warehouse")
    ] == [1, 1, 0]
    assert unrelated_file.exists()
