"""Test the generic operators against plain Python, on skewed data where one key has at least a third of the rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from playmart.operators.differences import diff_rows
from playmart.operators.hot_keys import HOT_ROWS_SETTING, split_hot_keys
from playmart.operators.intervals import merge_intervals
from playmart.operators.joins import replicate_rows, lookup, estimate_table_bytes
from playmart.operators.numbering import get_next_id, number_groups, number_rows
from playmart.operators.ranking import greatest_row, top_rows
from playmart.operators.repeats import distinct_rows, unseen_rows
from playmart.operators.sequence import (
    distinct_with_next,
    assign_range_buckets,
    with_next,
    with_position,
    with_previous,
)
from playmart.sources.tables import create_literal_df
from tests.support import normalize_rows, collect_sorted_rows, create_session

_rng = random.Random(3)
PAIRS = [
    (_rng.choice([0, 0, 0, 1, 2, 3, 4]), _rng.randrange(-50, 300)) for _ in range(400)
] + [(9, 7)]
VALUES_BY_KEY = {
    key: [value for _, value in rows]
    for key, rows in groupby(sorted(set(PAIRS)), lambda pair: pair[0])
}
EXPECTED_LEAD_ROWS = normalize_rows(
    (key, *pair)
    for key, values in VALUES_BY_KEY.items()
    for pair in zip(values, [*values[1:], None])
)


@pytest.fixture
def pairs(spark):
    return create_literal_df(spark, PAIRS, "key int, value bigint")


def test_lead_lag_and_row_number_span_range_buckets(pairs):
    args = (pairs.distinct(), ["key"], ["value"], expr("floor(value / 10)"))
    assert (
        collect_sorted_rows(with_next(*args), "key", "value", "next.value")
        == EXPECTED_LEAD_ROWS
    )
    assert collect_sorted_rows(
        with_previous(*args), "key", "value", "previous.value"
    ) == normalize_rows(
        (key, *pair)
        for key, values in VALUES_BY_KEY.items()
        for pair in zip(values, [None, *values])
    )
    assert collect_sorted_rows(
        with_position(*args), "key", "position", "value"
    ) == normalize_rows(
        (key, *numbered)
        for key, values in VALUES_BY_KEY.items()
        for numbered in enumerate(values, start=1)
    )


@pytest.mark.parametrize(
    "hot_rows", [0, 100, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_distinct_with_next_is_independent_of_hot_key_threshold(spark, hot_rows):
    df = create_literal_df(
        create_session(spark, {HOT_ROWS_SETTING: hot_rows}),
        PAIRS,
        "key int, value bigint",
    )
    lead_df = distinct_with_next(df, "key", ["value"])
    assert (
        collect_sorted_rows(lead_df, "key", "value", "next.value") == EXPECTED_LEAD_ROWS
    )


def test_split_hot_keys_skips_split_when_hot_keys_exceed_limit(spark):
    df = create_literal_df(
        create_session(spark, {HOT_ROWS_SETTING: 1}), PAIRS, "key int, value bigint"
    )
    assert split_hot_keys(df, "key", most_listed=2) == (None, df)
    assert collect_sorted_rows(split_hot_keys(df, "key").ordinary) == [(9, 7)]


def test_top_rows_returns_ranked_top_n_per_key(pairs):
    assert collect_sorted_rows(
        top_rows(pairs.distinct(), ["key"], [desc("value")], 3), "key", "rank", "value"
    ) == normalize_rows(
        (key, *ranked)
        for key, values in VALUES_BY_KEY.items()
        for ranked in enumerate(values[::-1][:3], start=1)
    )


def test_greatest_row_does_not_mix_values_across_rows(spark):
    df = create_literal_df(
        spark,
        [(1, 2, None), (1, 1, "z"), (1, None, "z"), (2, None, None)],
        "key int, a int, b string",
    )
    assert collect_sorted_rows(greatest_row(df, ["key"], ["a", "b"])) == [
        (1, 2, None),
        (2, None, None),
    ]


def test_merges_intervals_within_max_gap(pairs):
    expected = []
    for key, start in sorted(PAIRS):
        end = start + start % 7
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 3:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    intervals_df = pairs.selectExpr(
        "key", "value AS started", "value + pmod(value, 7) AS ended", "1 AS parts"
    )
    assert collect_sorted_rows(
        merge_intervals(intervals_df, "key", 3, F.sum("parts").alias("parts"))
    ) == normalize_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    df = create_literal_df(
        spark,
        [("a", 0.0), ("a", -0.0), ("a", None), (None, 1.0), ("b", 2.0)],
        "k string, n double",
    )
    lookup_df = create_literal_df(
        spark,
        [("a", 0.0, 1), ("a", 0.0, 2), ("a", None, 3)],
        "k string, n double, found int",
    )
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["k", "n"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["k", "n"], how))


def test_replicate_rows_handles_counts_above_block_size(spark):
    df = create_literal_df(spark, [(0,), (1,), (None,), (140_000,)], "times int")
    grouped_replicas = replicate_rows(df, col("times"), "copy").groupBy("times")
    stats_df = grouped_replicas.agg(count("*"), count_distinct("copy"), F.max("copy"))
    assert collect_sorted_rows(stats_df) == [
        (1, 1, 1, 0),
        (140_000, 140_000, 140_000, 139_999),
    ]


def test_row_numbers_are_consecutive_and_ordered_across_files(spark):
    df = create_session(spark, {"spark.sql.files.maxRecordsPerFile": 40}).range(
        500, numPartitions=3
    )
    numbered_df = number_rows(df.orderBy(desc("id")), "number", start=10)
    assert collect_sorted_rows(numbered_df) == [
        (10 + offset, 499 - offset) for offset in range(500)
    ]
    assert get_next_id(numbered_df, "number") == 510
    assert get_next_id(numbered_df, "id") == 500
    assert get_next_id(number_rows(df.limit(0), "number"), "number") == 0


def test_row_hashes_distinguish_null_positions_and_column_boundaries(spark):
    variants = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (1, "", "a"),
        (1, "ab", "c"),
        (1, "a", "bc"),
    ]
    df = create_literal_df(spark, variants * 2, "kept int, left string, right string")
    assert distinct_rows(df, ["kept"]).count() == len(variants)


def test_unseen_rows_treats_nulls_as_equal(spark):
    incoming_df = create_literal_df(
        spark, [(1, None), (2, None), (2, None), (None, None)], "a int, b string"
    )
    existing_df = create_literal_df(
        spark, [(1, None, "x"), (3, "c", "x")], "a int, b string, other string"
    )
    assert collect_sorted_rows(unseen_rows(incoming_df, existing_df)) == [
        (None, None),
        (2, None),
    ]


def test_range_buckets_are_balanced_for_hot_key_with_clustered_values(spark):
    df = spark.range(40_000).selectExpr(
        "1 AS key", "id % 3 AS ts", "string(hash(id)) AS song"
    )
    bucket_sizes = [
        size
        for _, size in collect_sorted_rows(
            assign_range_buckets(df, ["key"], ["ts", "song"]).groupBy("stretch").count()
        )
    ]
    assert len(bucket_sizes) >= spark.sparkContext.defaultParallelism and max(
        bucket_sizes
    ) < 2 * 40_000 / len(bucket_sizes)


def test_groups_are_numbered_in_order_without_gaps(pairs):
    expected = [(number, *row) for number, row in enumerate(sorted(set(PAIRS)))]
    assert (
        collect_sorted_rows(number_groups(pairs.distinct(), "number", ["key"]))
        == expected
    )


def test_diff_rows_counts_duplicates_and_treats_nulls_as_equal(spark):
    left_df = create_literal_df(
        spark, [(1, None), (2, "a"), (2, "a"), (3, "")], "a int, b string"
    )
    right_df = create_literal_df(
        spark, [(None, "1"), ("a", "2"), (None, "3")], "x string, y string"
    )
    diff_df = diff_rows(left_df, right_df, [("a", col("y").cast("int")), ("b", "x")])
    assert collect_sorted_rows(diff_df) == [
        (2, "a", 2, 1),
        (3, None, 0, 1),
        (3, "", 1, 0),
    ]


@pytest.mark.parametrize(
    ("value", "size"),
    [
        ("id", 16),
        ("'éé'", 20),
        ("string(NULL)", 16),
        ("x'0102'", 18),
        ("array(1, 2, NULL)", 64),
        ("CAST(NULL AS array<string>)", 16),
        ("array(named_struct('a', 'xyz', 'b', array(id)))", 83),
        ("map('ab', 'c')", 67),
    ],
)
def test_table_size_estimate_includes_variable_length_and_nested_values(
    spark, value, size
):
    df = spark.range(3).selectExpr(f"{value} AS `a.b`")
    assert (estimate_table_bytes(df), estimate_table_bytes(df.filter("false"))) == (
        3 * (16 + size),
        0,
    )
