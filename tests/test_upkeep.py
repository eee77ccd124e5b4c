"""Tests for compaction, erasure and replay: failure recovery, idempotency, and files written by other runs."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from playmart import filesystem
from playmart.loads.erasure import ErasureTarget, erase_users, extract_user_id
from playmart.schemas import Table
from playmart.sinks import Folder, LoadMode
from playmart.sinks.upkeep import compact, list_data_files
from playmart.sources.tables import create_literal_df
from playmart.staging.records import RecordFormat
from playmart.staging.replay import CorrectableStaging
from playmart.workspace import new_folder_path
from tests.support import get_parquet_file_mtimes, collect_sorted_rows, count_rows_read

PLAYS = Table("plays", {"userid": "bigint", "text": "string"}).partitioned(month="int")
# Calls where a rewrite can fail: before the commit, before moving the new files, and before deleting the old ones.
FAILURE_POINTS = [
    (filesystem, "write_note"),
    (filesystem, "move_contents"),
    (filesystem.folder_registry, "remove"),
]
parametrize_failure_points = pytest.mark.parametrize(
    "owner, call", FAILURE_POINTS, ids=[call for _, call in FAILURE_POINTS]
)


def create_populated_folder(
    spark, parent_path=None, table=PLAYS, rows=40, files=4
) -> Folder:
    """Create a table with two month partitions, `files` files per partition, and ten rows per user."""
    target = Folder(spark, parent_path or new_folder_path(spark, "test"), table)
    ids_df = spark.range(rows, numPartitions=files)
    target.load(
        ids_df.selectExpr(
            "id div 10 AS userid", "sha(string(id)) AS text", "id % 2 AS month"
        )
    )
    return target


def stopped(monkeypatch, owner, call, action) -> None:
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(owner, call, Mock(side_effect=InterruptedError))
        action()


@parametrize_failure_points
def test_interrupted_compaction_preserves_rows_and_retry_cleans_up(
    spark, monkeypatch, owner, call
):
    target = create_populated_folder(spark)
    rows = collect_sorted_rows(target.read())
    stopped(monkeypatch, owner, call, lambda: compact(target))
    assert collect_sorted_rows(target.read()) == rows
    assert compact(target) == []
    compacted_mtimes = get_parquet_file_mtimes(target.path)
    assert (
        len(compacted_mtimes) == 2
        and collect_sorted_rows(spark.read.parquet(target.path)) == rows
    )
    assert (
        compact(target) == []
        and get_parquet_file_mtimes(target.path) == compacted_mtimes
    )


@pytest.mark.parametrize("order", [(), ("userid",)], ids=["unsorted", "sorted"])
def test_compaction_writes_multiple_files_for_large_partition_and_skips_others(
    spark, order
):
    target = create_populated_folder(
        spark, table=replace(PLAYS, sort_by=order), rows=20_000, files=40
    )
    rows = collect_sorted_rows(target.read())
    other_mtimes = get_parquet_file_mtimes(f"{target.path}/month=0")
    compact(target, [{"month": 1}], file_bytes=100_000)
    sizes = sorted(file.size for file in list_data_files(target)["/month=1"])
    assert len(sizes) > 2 and 50_000 <= sizes[1] <= sizes[-1] < 200_000
    assert (
        collect_sorted_rows(target.read()) == rows
        and get_parquet_file_mtimes(f"{target.path}/month=0") == other_mtimes
    )


def test_compaction_hides_and_reports_files_from_other_runs_without_deleting_them(
    spark, tmp_path
):
    target = create_populated_folder(spark, str(tmp_path / "a b+c%"))
    rows = collect_sorted_rows(target.read())
    mtimes_before = get_parquet_file_mtimes(tmp_path)
    obsolete_paths = {Path(path.removeprefix("file:")) for path in compact(target)}
    assert (
        mtimes_before.keys() < obsolete_paths
        and mtimes_before.items() < get_parquet_file_mtimes(tmp_path).items()
    )
    target.load(create_literal_df(spark, [(9, "new", 0)], PLAYS.ddl), LoadMode.APPEND)
    assert collect_sorted_rows(target.read()) == [*rows, (9, "new", 0)]
    assert target.read_partitions([{"month": 1}]).count() == 20


@parametrize_failure_points
def test_erasure_rewrites_only_affected_files_and_completes_on_retry(
    spark, monkeypatch, owner, call
):
    target = create_populated_folder(spark)
    users_df = create_literal_df(spark, [(2,), (2,), (None,), (77,)], "id bigint")
    retained_rows = collect_sorted_rows(target.read().filter("userid != 2"))
    mtimes_before = get_parquet_file_mtimes(target.path)
    erasure_targets = [ErasureTarget(target, col("userid"))]
    stopped(monkeypatch, owner, call, lambda: erase_users(users_df, erasure_targets))
    assert collect_sorted_rows(target.read().filter("userid != 2")) == retained_rows
    assert erase_users(users_df, erasure_targets) == []
    mtimes_after = get_parquet_file_mtimes(target.path)
    assert len(mtimes_before.items() & mtimes_after.items()) == 6
    assert collect_sorted_rows(spark.read.parquet(*map(str, mtimes_after))) == [
        row[:2] for row in retained_rows
    ]
    erase_users(users_df, erasure_targets)
    assert get_parquet_file_mtimes(target.path) == mtimes_after


def test_erasure_reads_full_rows_only_from_affected_files(spark):
    target = create_populated_folder(spark, rows=4000, files=20)
    user_df = create_literal_df(spark, [(2,)], "id bigint")
    assert (
        count_rows_read(
            spark, lambda: erase_users(user_df, [ErasureTarget(target, col("userid"))])
        )
        < 4000 + 250
    )


def test_truncated_partition_stays_empty_after_interrupted_compaction(
    spark, monkeypatch
):
    target = create_populated_folder(spark)
    stopped(monkeypatch, filesystem, "move_contents", lambda: compact(target))
    target.empty({"month": 0})
    assert collect_sorted_rows(target.read().groupBy("month").count()) == [(1, 20)]


def test_extract_user_id_uses_last_numeric_user_field(spark):
    # These lines are synthetic and mostly malformed.
    expected = {
        '{"userId": "12"': 12,
        '{"USERID" :007, "other": 5}': 7,
        '"userId":1 "userid":"23x" "userId":""': 23,
        '{"userId": -5}': None,
        '{"userId": 99999999999999999999}': None,
        "userId: 1": None,
    }
    lines_df = create_literal_df(spark, zip(expected), "line string")
    assert dict(lines_df.select("line", extract_user_id("line")).collect()) == expected


@parametrize_failure_points
def test_replay_stages_each_corrected_line_once(spark, monkeypatch, owner, call):
    staging = CorrectableStaging(
        spark,
        new_folder_path(spark, "test"),
        RecordFormat.any_case(Table("lines", {"n": "int"})),
    )
    line_schema = "file_path string, line_no bigint, line string"
    lines = [("f", 1, '{"n": 1}'), ("f", 2, "cut"), ("f", 3, "cut"), ("F", 2, "cut")]
    staging.load(create_literal_df(spark, lines, line_schema))
    mtimes_before = get_parquet_file_mtimes(staging.staged.path)
    resent_lines = [(2, "cut", 4), (2, '{"n": 3}', 5), (2, '{"N": 2}', 5), (2, "{}", 6)]
    resent_lines += [(1, '{"n": 9}', 4), (3, "[]", 4), (4, "{}", 4)]
    rows = [
        ("f", line_no, text, date(2025, 1, day))
        for line_no, text, day in 2 * resent_lines
    ]
    corrections_df = create_literal_df(spark, rows, f"{line_schema}, sent_date date")
    stopped(monkeypatch, owner, call, lambda: staging.replay(corrections_df))
    staging.replay(corrections_df)
    assert collect_sorted_rows(staging.staged.read()) == [
        ("f", 1, 1, None, "staged"),
        ("f", 2, 2, date(2025, 1, 5), "replayed"),
    ]
    assert collect_sorted_rows(
        staging.quarantine.read(), "file_path", "line_no", "record"
    ) == [("F", 2, "cut"), ("f", 3, "cut")]
    mtimes_after = get_parquet_file_mtimes(Path(staging.staged.path).parent)
    staging.replay(corrections_df)
    assert (
        mtimes_before.items() < mtimes_after.items()
        and get_parquet_file_mtimes(Path(staging.staged.path).parent) == mtimes_after
    )
