"""Tests for ingestion audits, using inputs small enough to verify by hand. The malformed lines are synthetic."""

from datetime import date

from playmart.quality.reports import delivery_volumes
from playmart.schemas import inputs, warehouse
from playmart.sources.raw_files import read_small_files
from playmart.sources.tables import create_literal_df
from playmart.staging import audit
from playmart.staging.load import StagingFolder
from playmart.staging.records import RecordFormat
from tests.support import (
    make_event,
    events,
    make_log_line,
    collect_sorted_rows,
    make_song_json,
    write_files,
)


def test_every_file_is_staged_or_quarantined(spark, tmp_path):
    file_contents = {
        "a/good.json": make_song_json(),
        "a/b/untitled.bak": make_song_json(title=None),
        "blank.json": "",
    }
    input_dir = write_files(
        tmp_path / "songs", {name: [content] for name, content in file_contents.items()}
    )
    staging = StagingFolder(
        spark, str(tmp_path), RecordFormat.by_name(warehouse.STAGING_SONGS)
    )
    staging.load(read_small_files(spark, input_dir))
    assert collect_sorted_rows(staging.staged(), "song_id") == [("S1",)]
    assert [
        (path.rpartition("/")[2], record, reason)
        for path, record, reason in collect_sorted_rows(staging.rejected())
    ] == [
        ("untitled.bak", make_song_json(title=None), "not_null(title)"),
        ("blank.json", "", "not_an_object"),
    ]


def test_load_errors_reports_multiple_errors_per_line_and_ignores_empty_values(spark):
    lines = [
        make_log_line(userid="", ts="5", song="é" * 128),
        make_log_line(status=2**31, length="n/a", song="é" * 129),
        "[]",
    ]
    lines_df = create_literal_df(
        spark,
        [("file", *numbered_line) for numbered_line in enumerate(lines, 1)],
        inputs.LOG_LINES.ddl,
    )
    errors_df = audit.load_errors(
        lines_df, RecordFormat.by_name(inputs.EVENTS, inputs.EVENT_FIELDS)
    )
    assert collect_sorted_rows(errors_df, "line_no", "field", "reason") == [
        (2, "length", "bad_number"),
        (2, "song", "too_long"),
        (2, "status", "bad_number"),
        (3, "*", "not_an_object"),
    ]


def test_field_inventory_distinguishes_strings_from_other_json_types(spark):
    values = [
        '"1"',
        '"true"',
        '"{\\""',
        '""',
        "-1.5",
        "true",
        "[1]",
        '{"a": 1}',
        "null",
        '1, "a": null',
    ]
    lines_df = create_literal_df(
        spark,
        zip([*(f'{{"a": {value}}}' for value in values), '{"A": 1}', "junk"]),
        "line string",
    )
    actual = collect_sorted_rows(audit.field_inventory({"log": lines_df}))
    assert actual == [("log", "A", 0, 1, 0, 0, 0, 10), ("log", "a", 4, 1, 1, 2, 2, 1)]


def test_detects_item_gaps_within_and_across_bitmap_words(spark):
    items = [1, 2, 2, 5, 63, 64, 130, 2**31 - 1, -1, None]
    gaps_df = audit.item_gaps(
        events(
            spark,
            make_event(sessionid=2),
            *(make_event(iteminsession=item) for item in items),
        )
    )
    assert collect_sorted_rows(gaps_df, "first_missing", "last_missing") == [
        (0, 0),
        (3, 4),
        (6, 62),
        (65, 129),
        (131, 2**31 - 2),
    ]


def test_delivery_volume_is_compared_with_trailing_median(spark):
    counts_by_day = {1: 6, 2: 6, 3: 13, 5: 2, 6: 3}
    events_df = events(
        spark,
        *(
            make_event(log_date=date(2024, 12, day))
            for day, count in counts_by_day.items()
            for _ in range(count)
        ),
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(
            delivery_volumes(events_df, "log_date"), "log_date", "status"
        )
    ]
    assert statuses == ["normal", "normal", "high", "missing", "low", "normal"]
