"""Test data quality checks, check suites and row-level validation."""

import json
import logging

import pytest

from playmart.operators.screening import max_bytes, not_null, validate_rows
from playmart.quality import checks
from playmart.quality.checks import ERROR, FAILED, PASSED, SKIPPED, Check, CheckFailed
from playmart.sources.tables import create_literal_df
from tests.support import make_event, events, collect_sorted_rows


def create_value_df(spark, *values):
    return create_literal_df(spark, zip(values), "value string")


def run_check(spark, check):
    outcome = checks.run_check(spark, check)
    return outcome.observed, outcome.status


@pytest.mark.parametrize(
    "values, verdict",
    [((), (0, FAILED)), ((None,), (0, FAILED)), (("", None), (1, PASSED))],
)
def test_has_data_counts_non_null_values(spark, values, verdict):
    assert (
        run_check(spark, checks.has_data(create_value_df(spark, *values), "value"))
        == verdict
    )


@pytest.mark.parametrize(
    "values, verdict",
    [((None, None, "a", "A"), (0, PASSED)), (("a", "a", "a"), (1, FAILED))],
)
def test_no_duplicates_counts_duplicate_keys_and_ignores_nulls(spark, values, verdict):
    assert (
        run_check(spark, checks.no_duplicates(create_value_df(spark, *values), "value"))
        == verdict
    )


@pytest.mark.parametrize(
    "values, verdict",
    [
        (("M", "F", "F"), (0, PASSED)),
        (("M",), (1, FAILED)),
        (("M", "F", None, "f"), (2, FAILED)),
        ((), (2, FAILED)),
    ],
)
def test_valid_values_requires_exact_match_with_allowed_set(spark, values, verdict):
    assert (
        run_check(
            spark,
            checks.valid_values(create_value_df(spark, *values), "value", ["M", "F"]),
        )
        == verdict
    )


def test_sql_check_supports_custom_transform_and_message(spark):
    default_check = Check("plain", "SELECT 1, 'a'", [(1, "a")])
    custom_check = Check(
        "worded",
        "SELECT explode(array(1, 2))",
        3,
        len,
        "Found {observed}, wanted {expected}.",
    )
    outcomes = checks.run_checks(spark, [custom_check, default_check])
    assert [(outcome.status, outcome.message) for outcome in outcomes] == [
        (FAILED, "Found 2, wanted 3."),
        (PASSED, None),
    ]


def test_checks_handle_large_results_and_isolate_errors(spark):
    duplicates_check = Check(
        "keys",
        "SELECT id % 20000 FROM range(40000) GROUP BY 1 HAVING count(*) > 1",
        0,
        len,
    )
    row_list_check = Check("listed", spark.range(10**12), [(0,), (1,)])
    aggregate_check = Check(
        "in_spark",
        spark.range(50_000),
        49_999,
        lambda rows: rows.query.agg({"id": "max"}).first()[0],
    )
    iteration_check = Check(
        "looped",
        spark.range(100),
        (4950, 99),
        lambda rows: (sum(row.id for row in rows), rows[-1].id),
    )
    outcomes = checks.run_checks(
        spark,
        [
            duplicates_check,
            Check("broken", "SELECT nothing", 0),
            row_list_check,
            aggregate_check,
            iteration_check,
        ],
    )
    assert [outcome.status for outcome in outcomes] == [
        FAILED,
        ERROR,
        FAILED,
        PASSED,
        PASSED,
    ]
    assert outcomes[0].message == "Data check failed! Expected 20000 to equal 0!"
    with pytest.raises(CheckFailed, match="table.broken: AnalysisException"):
        checks.run_suite(spark, {"table": [outcomes[1].check]}, strict=True)


def test_check_table_names_do_not_leak_into_catalog(spark):
    check = Check(
        "braces",
        "WITH own AS (SELECT '{a}' AS text FROM numbers) SELECT * FROM own -- all of them;",
        3,
        len,
    )
    assert (
        checks.run_check(spark, check, tables={"numbers": spark.range(3)}).status
        == PASSED
    )
    assert not spark.catalog.tableExists("numbers")


def test_suite_skips_remaining_checks_for_table_after_first_failure(spark, caplog):
    suite = checks.dimension_suite(
        {
            "empty": (create_value_df(spark), "value"),
            "fine": (create_value_df(spark, "a"), "value"),
        }
    )
    with caplog.at_level(logging.INFO, "playmart"):
        results = checks.run_suite(spark, suite)
    statuses = {
        table: [outcome.status for outcome in outcomes]
        for table, outcomes in results.items()
    }
    assert statuses == {"empty": [FAILED, SKIPPED], "fine": [PASSED, PASSED]}
    assert {
        "Check fine.no_duplicates passed.",
        "Check empty.no_duplicates skipped.",
    } <= set(caplog.messages)
    with pytest.raises(CheckFailed, match="empty.has_data: .* Expected 0 to exceed 0"):
        checks.run_suite(spark, suite, strict=True)


def test_invalid_row_is_quarantined_once_with_all_rule_violations(spark):
    events_df = events(
        spark, make_event(gender=None), make_event(userid=2, ts=None, gender="ß")
    )
    accepted_df, rejected_df = validate_rows(
        events_df, not_null(["ts"]) + max_bytes(1, ["gender"])
    )
    assert collect_sorted_rows(accepted_df, "userid") == [(1,)]
    [(record_json, reason)] = collect_sorted_rows(rejected_df, "record", "reason")
    assert (json.loads(record_json)["userid"], reason) == (
        2,
        "not_null(ts),max_1_byte(gender)",
    )
