"""Tests for raw file readers, archive restoration, and the shared working folder."""

import gzip
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from playmart.schemas import inputs
from playmart.sources.archive import archived_path, restore_lines
from playmart.sources.raw_files import (
    daily_logs,
    read_json_at_depth,
    read_lines,
    read_small_files,
    resolve_source,
)
from playmart.sources.tables import create_literal_df
from playmart.workspace import materialize, get_shared_folder
from tests.support import normalize_rows, collect_sorted_rows, write_files


@pytest.mark.parametrize(
    "source, path",
    [
        ("logs/{a,b}/*.json", "logs/{a,b}/*.json"),
        ("logs/{run:%Y}/{a,b}/{run:%m-%dT%H}*", "logs/2024/{a,b}/03-05T07*"),
        (daily_logs("logs"), "logs/2024/03/2024-03-05-events*"),
        (lambda run_time: f"logs/{run_time.day}", "logs/5"),
    ],
)
def test_resolve_source_handles_static_and_run_dependent_paths(source, path):
    assert resolve_source(source, datetime(2024, 3, 5, 7)) == path


def test_reads_only_json_files_at_exact_depth(spark, tmp_path):
    names = [
        "A/B/wanted.json",
        "A B/é/wanted too.json",
        "A/shallow.json",
        "A/B/C/deep.json",
        "A/B/other.json.bak",
    ]
    folder = write_files(tmp_path, {name: [name] for name in names})
    assert collect_sorted_rows(
        read_json_at_depth(spark, folder, 2), "line"
    ) == normalize_rows(zip(names[:2]))


def test_read_small_files_handles_json_lines_and_multiline_json(spark, tmp_path):
    multiline_json = ["{", '  "a": {', "  }", "}"]
    folder = write_files(
        tmp_path,
        {
            "lines.json": ["{}", '{"cut', "{}"],
            "spread.json": multiline_json,
            "blank.json": [""],
        },
    )
    actual = collect_sorted_rows(read_small_files(spark, folder), "line")
    assert actual == normalize_rows(
        zip(["{}", '{"cut', "{}", "\n".join(multiline_json), ""])
    )


def test_reads_hidden_empty_and_compressed_files_and_skips_markers(spark, tmp_path):
    names = [
        "plain.json",
        "_u.json",
        ".h.json",
        "_B/x.json",
        "a/b/c/d/.deep/x.json",
        "_k=1/_v=2",
        "_metadata/x",
    ]
    markers = ["_SUCCESS", "a/.gone.json.crc", "_temporary/0/x.json", "a/.x._COPYING_"]
    folder = write_files(
        tmp_path, {**{name: [name] for name in names + markers}, "empty.json": []}
    )
    for name in ("packed.json.gz", "_packed.json.gz"):
        (tmp_path / name).write_bytes(gzip.compress(name.encode()))
        names.append(name)
    assert collect_sorted_rows(read_lines(spark, folder), "line") == normalize_rows(
        zip(names)
    )
    assert collect_sorted_rows(
        read_lines(spark, f"{folder}/*.json"), "line"
    ) == normalize_rows(zip(names[:3]))
    assert collect_sorted_rows(read_lines(spark, f"{folder}/_B"), "line") == [
        ("_B/x.json",)
    ]
    (tmp_path / "damaged.gz").write_text("damaged.gz")
    contents = {name: name for name in [*names, "damaged.gz"]} | {"empty.json": ""}
    expected = [
        (f"file:{folder}/{name}", content) for name, content in contents.items()
    ]
    assert collect_sorted_rows(read_small_files(spark, folder)) == normalize_rows(
        expected
    )


def test_restore_lines_round_trips_lines_and_paths(spark, tmp_path):
    paths = [
        "a/b.json",
        "_hidden/.file",
        "../outside",
        "/rooted",
        "plain.gz",
        "100% é+~/[*].json",
        "a//b/",
        "",
    ]
    lines = [
        (path, line_no, text)
        for path in paths
        for line_no, text in enumerate(["one", "", " é ", "one", "5"], 1)
    ]
    folder = str(tmp_path / "restored")
    restore_lines(
        create_literal_df(spark, lines, inputs.LOG_LINES.ddl), folder, lines_per_piece=2
    )
    restored_df = read_lines(spark, folder).select(
        archived_path("file_path", spark, folder), "line"
    )
    assert collect_sorted_rows(restored_df) == normalize_rows(
        (path, text) for path, _, text in lines
    )
    assert list(tmp_path.iterdir()) == [Path(folder)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs://shared/work/"
    assert get_shared_folder(cluster_session) == "hdfs://shared/work"
