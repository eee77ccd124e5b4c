"""Test table sinks: load modes, constraints, file layouts and atomic versioning."""

from dataclasses import replace
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, spark_partition_id

from playmart import filesystem
from playmart.loads.from_sql import load_from_sql
from playmart.operators.ranking import greatest_row
from playmart.schemas import Table
from playmart.sinks import (
    Database,
    Folder,
    LoadMode,
    MergingFolder,
    SettlingFolder,
    VersionedFolder,
)
from playmart.sinks.layout import repartition_by_range, repartition_by_folder
from playmart.sources.raw_files import read_lines
from playmart.sources.tables import create_literal_df
from playmart.staging.load import stage_into_tables
from playmart.staging.records import RecordFormat
from playmart.workspace import generate_unique_name
from tests.support import (
    get_parquet_file_mtimes,
    collect_sorted_rows,
    count_rows_read,
    create_session,
    write_files,
)

ITEMS = Table(
    "items",
    {"id": "bigint", "label": "string"},
    required=("id",),
    max_bytes={"label": 4},
)
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    """Return a factory for path-based or catalog-backed table sinks."""

    def create_sink(table):
        if request.param == "folder":
            return Folder(spark, str(tmp_path), table)
        database = Database(spark, generate_unique_name("test"), str(tmp_path))
        database.create([table])
        return database[table]

    return create_sink


def items(spark, *rows):
    return create_literal_df(spark, rows, ITEMS.ddl)


def test_load_overwrites_by_default_and_append_preserves_existing_files(
    spark, store, tmp_path
):
    target = store(ITEMS)
    assert collect_sorted_rows(target.read()) == []
    target.load(items(spark, (1, "old")))
    target.load(items(spark, (2, "new")))
    mtimes_before = get_parquet_file_mtimes(tmp_path)
    target.load(items(spark, (2, "new")), LoadMode.APPEND)
    assert collect_sorted_rows(target.read()) == [(2, "new"), (2, "new")]
    assert mtimes_before.items() < get_parquet_file_mtimes(tmp_path).items()


def test_append_does_not_commit_task_output_from_failed_job(spark, store, tmp_path):
    target = store(ITEMS)
    # Completed task output is staged at this path until the job commits.
    items(spark, (1, "lost")).write.parquet(
        f"{tmp_path}/items/_temporary/0/task_202412010000_0001_m_000000"
    )
    target.load(items(spark, (1, "new")), LoadMode.APPEND)
    assert collect_sorted_rows(target.read()) == [(1, "new")]


def test_load_maps_columns_by_position_and_casts_to_target_types(spark, store):
    target = store(ITEMS.with_columns(unlisted="int"))
    df = create_literal_df(spark, [(12, "34")], "id int, label string")
    target.load(df, columns=["label", "id"])
    assert collect_sorted_rows(target.read()) == [(34, "12", None)]
    with pytest.raises(ValueError, match="no column name"):
        target.load(df, columns=["name", "id"])


@pytest.mark.parametrize(
    "row, rule",
    [((None, "a"), "id breaks not_null"), ((1, "ééé"), "label breaks max_4_bytes")],
)
def test_constraint_violation_fails_load(spark, store, row, rule):
    target = store(ITEMS)
    with pytest.raises(PySparkException, match=rule):
        target.load(items(spark, (2, "fine"), row), LoadMode.APPEND)
    assert collect_sorted_rows(target.read()) == []


def test_partition_reload_overwrites_only_target_partition(spark, store):
    target = store(ITEMS.partitioned(run="string"))
    for run, row in [
        ("007", (1, "a")),
        ("it's 10:00", (2, "b")),
        ("it's 10:00", (3, "c")),
    ]:
        target.load(items(spark, row), partition={"run": run})
    assert collect_sorted_rows(target.read()) == [
        (1, "a", "007"),
        (3, "c", "it's 10:00"),
    ]
    target.load(items(spark, (4, "d")), partition={"run": "{a,b}*"})
    assert collect_sorted_rows(target.read_partitions([{"run": "{a,b}*"}]), "id") == [
        (4,)
    ]


def test_read_since_excludes_earlier_partitions(spark, store):
    target = store(ITEMS.partitioned(day="date"))
    days = [None, date(2024, 9, 30), date(2024, 10, 1), date(2025, 1, 1)]
    target.load(
        create_literal_df(spark, [(1, "a", day) for day in days], target.table.ddl)
    )
    assert collect_sorted_rows(target.read_since(days[2]), "day") == list(zip(days[2:]))
    assert collect_sorted_rows(target.read_since(date.max)) == []


def test_reload_drops_stale_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    session = create_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    target = Folder(session, str(tmp_path), replace(ITEMS, partition_by=("label",)))
    target.load(items(session, (1, "a")))
    target.load(items(session, (2, "b")))
    assert collect_sorted_rows(target.read()) == [(2, "b")]


def test_generated_ids_are_unique_across_appends(spark, store):
    target = store(Table("items", ITEMS.columns, unique_id="id"))
    for _ in range(2):
        target.load(
            spark.range(20, numPartitions=2).selectExpr("'same' AS label"),
            LoadMode.APPEND,
        )
    assert len(set(collect_sorted_rows(target.read(), "id"))) == 40


def test_range_partitioned_files_are_sorted_and_overlap_only_at_boundaries(
    spark, tmp_path
):
    session = create_session(spark, NO_COALESCE)
    df = session.range(3000, numPartitions=4).selectExpr(
        "pmod(hash(id), 500) AS id", "'a' AS label"
    )
    Folder(session, str(tmp_path), replace(ITEMS, range_by="id")).load(df)
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in get_parquet_file_mtimes(tmp_path)
    )
    assert len(ids_per_file) > 1 and all(ids == sorted(ids) for ids in ids_per_file)
    assert all(
        prev_ids[-1] <= next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
    )


@pytest.mark.parametrize(
    "divide",
    [
        lambda df: repartition_by_range(df, "key"),
        lambda df: repartition_by_folder(df, ["key"], rows_per_writer=500),
    ],
    ids=["range", "folders"],
)
def test_hot_key_is_distributed_across_write_tasks(spark, divide):
    skewed_df = (
        create_session(spark, NO_COALESCE)
        .range(6000, numPartitions=8)
        .selectExpr("IF(id % 2 = 0, 7, id) AS key")
    )
    assignments = collect_sorted_rows(
        divide(skewed_df).select("key", spark_partition_id())
    )
    assert len(assignments) == 6000
    assert len({partition_id for key, partition_id in assignments if key == 7}) > 2


def test_failed_publish_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    target = VersionedFolder(spark, str(tmp_path), ITEMS)
    target.publish(items(spark, (1, "old")))
    # Simulate an interrupted write: the next version has data files but no _SUCCESS marker.
    partial_writer = items(spark, (2, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    partial_writer.parquet(f"{target.path}/version=1")
    previous_df = target.read()
    assert collect_sorted_rows(previous_df) == [(1, "old")]
    target.publish(previous_df.union(items(spark, (3, "new"))))
    assert collect_sorted_rows(target.read()) == [(1, "old"), (3, "new")]
    assert collect_sorted_rows(previous_df) == [(1, "old")]


def test_publish_is_idempotent_per_version(spark, tmp_path):
    target = VersionedFolder(spark, str(tmp_path), ITEMS)
    for version, label in [(9, "a"), (10, "b"), (10, "c")]:
        target.publish(items(spark, (1, label)), version)
    assert collect_sorted_rows(target.read()) == [(1, "b")]


def test_publish_retains_finalized_rows_and_replaces_open_rows(spark, tmp_path):
    target = SettlingFolder(spark, str(tmp_path), ITEMS)
    for rows in ([(1, "done"), (2, "open")], [(2, "done"), (3, "open")]):
        target.publish(
            items(spark, *rows).withColumn("settled", expr("label = 'done'"))
        )
    assert collect_sorted_rows(target.read()) == [(1, "done"), (2, "done"), (3, "open")]
    assert collect_sorted_rows(target.read_open()) == [(3, "open")]


def test_tables_are_recovered_across_sessions_and_truncated_only_by_reset(
    spark, tmp_path
):
    # A new database name at the same location simulates a new session without a persistent metastore.
    first_db, second_db, third_db = (
        Database(spark, generate_unique_name("test"), str(tmp_path)) for _ in range(3)
    )
    table = ITEMS.partitioned(run="string")
    other_table = replace(ITEMS, name="other")
    first_db.create([table, other_table])
    first_db[table].load(items(spark, (1, "kept")), partition={"run": "one"})
    first_db[other_table].load(items(spark, (2, "kept")))
    second_db.create([table])
    assert collect_sorted_rows(second_db[table].read()) == [(1, "kept", "one")]
    for _ in range(2):
        third_db.reset([table])
        assert collect_sorted_rows(third_db[table].read()) == []
        third_db[table].load(items(spark, (3, "new")), partition={"run": "two"})
    assert collect_sorted_rows(first_db[other_table].read()) == [(2, "kept")]


def test_version_lookup_avoids_listing_and_tolerates_truncated_pointer_file(
    spark, tmp_path, monkeypatch
):
    target = VersionedFolder(spark, str(tmp_path), ITEMS)
    target.publish(items(spark, (1, "a")), 12)
    with monkeypatch.context() as patched:
        patched.delattr(filesystem, "matching_paths")
        assert target.version() == 12
    (tmp_path / "items/_current").write_text("1")
    assert target.version() == 12


def test_deltas_are_compacted_once_they_reach_snapshot_size(spark, tmp_path):
    target = MergingFolder(
        spark, str(tmp_path), ITEMS, lambda df: greatest_row(df, ["id"], ["label"])
    )
    for version in (0, 1, 1, 3, 4, 7, 8):
        target.add(items(spark, (0, str(version)), (version, "new")), version)
    assert collect_sorted_rows(target.read()) == [
        (version, "new") for version in (0, 1, 3, 4, 7, 8)
    ]
    assert 1 < len(list(tmp_path.glob("items/version=*"))) < 6


def test_read_partitions_returns_only_requested_partitions(spark, store):
    target = store(ITEMS.partitioned(year="int", month="int"))
    target.load(
        create_literal_df(
            spark,
            [(1, "a", 2024, 1), (2, "a", 2024, 11), (3, "a", None, None)],
            target.table.ddl,
        )
    )
    partition_specs = [
        {"year": year, "month": month}
        for year, month in [(2024, 1), (2030, 1), (None, None)]
    ]
    assert collect_sorted_rows(target.read_partitions(partition_specs), "id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(target.read_partitions([])) == []


def test_empty_string_and_null_are_distinct_partition_values(spark, tmp_path):
    target = Folder(
        spark, str(tmp_path), replace(ITEMS, partition_by=("label",), many_folders=True)
    )
    target.load(items(spark, (1, ""), (2, None)))
    assert collect_sorted_rows(target.read()) == [(1, ""), (2, None)]


def test_load_from_sql_maps_by_position_and_rejects_invalid_column_lists(spark, store):
    target = store(ITEMS.with_columns(small="tinyint"))
    sources = {"numbers": spark.range(1)}
    load_from_sql(target, "SELECT 9, 'old', 1")
    load_from_sql(
        target,
        "SELECT id + 7 AS id, id AS label FROM numbers",
        ["label", "id"],
        sources=sources,
    )
    load_from_sql(
        target, "SELECT 1, 'new', 999", mode=LoadMode.APPEND, null_if_unfit=True
    )
    for columns in (["id"], ["id", "id"], ["id", "name"]):
        with pytest.raises(ValueError):
            load_from_sql(target, "SELECT 1, 2", columns)
    assert collect_sorted_rows(target.read()) == [(0, "7", None), (1, "new", None)]
    load_from_sql(
        target, "SELECT * FROM own WHERE id > 0", sources={"own": target.read()}
    )
    assert collect_sorted_rows(target.read()) == [(1, "new", None)]


def test_staging_reads_input_once_and_handles_special_characters_in_paths(
    spark, tmp_path
):
    database = Database(spark, generate_unique_name("test"), str(tmp_path / "a b%"))
    table = ITEMS.partitioned(run="string")
    database.create([table, ITEMS.rejects()])
    lines_df = read_lines(
        spark,
        write_files(tmp_path / "logs", {"1.json": ['{"id": 1}', '{"id": 2}', "{}"]}),
    )
    staging_args = (
        RecordFormat.by_name(ITEMS),
        database[table],
        database[ITEMS.rejects()],
    )
    for _ in range(2):
        assert (
            count_rows_read(
                spark,
                lambda: stage_into_tables(
                    lines_df, *staging_args, LoadMode.RELOAD, {"run": "é 10:00"}
                ),
            )
            == 3
        )
        assert collect_sorted_rows(database[table].read(), "id", "run") == [
            (1, "é 10:00"),
            (2, "é 10:00"),
        ]
        assert collect_sorted_rows(
            database[ITEMS.rejects()].read(), "record", "reason"
        ) == [("{}", "not_null(id)")]
    assert sorted(path.name for path in (tmp_path / "a b%").iterdir()) == [
        "items",
        "items_rejects",
    ]
