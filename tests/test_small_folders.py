"""Test tables with many small partitions, whose files are written, listed and read by executor tasks."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from playmart.plans.migration import verify_copy
from playmart.quality.checks import CheckFailed
from playmart.schemas import Table
from playmart.sinks import Folder, LoadMode, small_folders
from playmart.sinks.stored import subfolder
from playmart.sources.tables import create_literal_df
from tests.support import (
    normalize_rows,
    get_parquet_file_mtimes,
    collect_sorted_rows,
    create_session,
    collect_stage_metrics,
)

ITEMS = Table(
    "items",
    {"id": "bigint", "year": "int", "label": "string"},
    required=("id",),
    partition_by=("year", "label"),
    many_folders=True,
)


def items(spark, *rows):
    return create_literal_df(spark, rows, ITEMS.ddl)


def create_items_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id", "int(id % 2) AS year", "string(id) AS label"
    )


def test_more_partitions_add_no_tasks_and_have_one_file_each(spark, tmp_path):
    max_task_counts = []
    for num_partitions in (50, 500):
        target, df = Folder(
            spark, str(tmp_path / str(num_partitions)), ITEMS
        ), create_items_df(spark, num_partitions)
        target.load(df)
        stages = collect_stage_metrics(
            spark, lambda target=target, df=df: verify_copy(target, df)
        )
        max_task_counts.append(max(stage.numTasks() for stage in stages))
    assert max_task_counts[1] <= max_task_counts[0]
    assert len(list(tmp_path.glob("500/items/*/*/*"))) == 500


def test_partition_layout_matches_spark_and_readers_are_interchangeable(
    spark, tmp_path
):
    session = create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    labels = [
        None,
        "007",
        "a/b",
        "50%",
        "%41",
        "a+b c",
        "x=y",
        "{a,b}*",
        "..",
        "_a",
        "line\nbreak",
        *["same"] * 9,
    ]
    rows = [
        (item_id, [None, -1][item_id % 2], label)
        for item_id, label in enumerate(labels)
    ]
    layouts = []
    for many_folders in (True, False):
        base_dir = tmp_path / f"a b% {many_folders}"
        Folder(session, str(base_dir), replace(ITEMS, many_folders=many_folders)).load(
            items(session, *rows)
        )
        target = Folder(session, str(base_dir), ITEMS)
        assert (
            collect_sorted_rows(target.read())
            == collect_sorted_rows(target.read_whole())
            == normalize_rows(rows)
        )
        layouts.append(
            {
                path.relative_to(base_dir)
                for path in base_dir.rglob("*")
                if path.is_dir()
            }
        )
    assert layouts[0] == layouts[1]


def test_load_overwrites_or_appends_and_leaves_table_unchanged_on_failure(
    spark, tmp_path
):
    target = Folder(spark, str(tmp_path), ITEMS)
    assert collect_sorted_rows(target.read_whole()) == []
    target.load(items(spark, (1, 1990, "old")))
    target.load(items(spark, (2, 2000, ""), (3, 2001, "a")))
    target.load(items(spark, (2, 2000, "")), LoadMode.APPEND)
    target.load(items(spark, (4, None, "b")).drop("year"), partition={"year": 2001})
    with pytest.raises(PySparkException, match="id breaks not_null"):
        target.load(items(spark, (None, 2000, "a")))
    assert collect_sorted_rows(target.read_whole()) == [
        (2, 2000, ""),
        (2, 2000, ""),
        (4, 2001, "b"),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["items"] and (
        tmp_path / "items/_SUCCESS"
    ).exists()
    target.empty()
    assert collect_sorted_rows(target.read_whole()) == []


def test_task_retry_after_partial_write_stores_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    started_partitions = []

    def flaky_subfolder(path, partition):
        started_partitions.append(partition)
        if len(started_partitions) == 3 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise OSError("lost on purpose")
        return subfolder(path, partition)

    monkeypatch.setattr(small_folders, "subfolder", flaky_subfolder)
    target = Folder(spark, str(tmp_path), ITEMS)
    df = create_items_df(spark, 300)
    target.load(df)
    assert (tmp_path / "died").exists()
    assert collect_sorted_rows(target.read_whole()) == collect_sorted_rows(df)


def test_verify_copy_fails_on_missing_file(spark, tmp_path):
    target = Folder(spark, str(tmp_path), ITEMS)
    df = create_items_df(spark, 5)
    target.load(df)
    min(get_parquet_file_mtimes(tmp_path)).unlink()
    with pytest.raises(CheckFailed, match="items differ from their source in 1 "):
        verify_copy(target, df)


def test_hadoop_only_filesystem_falls_back_to_spark_io(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.items.link./lake", tmp_path.as_uri()
    )
    target = Folder(spark, "viewfs://items/lake", ITEMS)
    df = create_items_df(spark, 3)
    target.load(df)
    assert collect_sorted_rows(target.read_whole()) == collect_sorted_rows(df)
    assert [path.name for path in tmp_path.iterdir()] == ["items"]
