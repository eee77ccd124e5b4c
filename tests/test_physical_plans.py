"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.analytics.sessions import build_play_sequence
from playmart.loads.facts import APPENDED_SONGPLAYS
from playmart.operators.joins import BROADCAST_SETTING, lookup, materialize_lookup
from playmart.schemas import lake
from playmart.sinks.layout import apply_layout
from playmart.sinks.stored import conform_to_schema
from playmart.sources.raw_files import read_lines
from playmart.sources.tables import read_staged_events, read_staged_songs
from playmart.staging.records import RecordFormat, parse_records, split_records
from playmart.star import dimensions, queries
from tests.support import get_executed_plan, create_session, write_files

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_fact_songplays_pushes_down_filter_prunes_columns_and_shuffles_once(
    spark, sample_data
):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(queries.fact_songplays(session, sample_data))
    assert "EqualTo(page,NextSong)" in plan and "firstname" not in plan
    assert count_shuffles(plan) == 1


def test_duplicates_are_dropped_before_shuffle(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(dimensions.artists(read_staged_songs(spark, sample_data))),
    )


def test_play_sequence_shuffles_once_for_unskewed_sessions(spark, sample_data):
    assert (
        count_shuffles(
            get_executed_plan(
                build_play_sequence(read_staged_events(spark, sample_data))
            )
        )
        == 1
    )


def test_lookup_between_aggregations_uses_skew_join(spark):
    session = create_session(spark, NO_BROADCAST | SMALL_PARTITIONS)
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "hash(id) AS value"
    )
    lookup_df = session.range(1000).groupBy(expr("id % 500 AS key")).count()
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )


@pytest.mark.parametrize(
    "limit, join", [(10**7, "BroadcastHashJoin"), (10**5, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_below_size_threshold(spark, limit, join):
    session = create_session(
        spark, {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": 1}
    )
    lookup_df = materialize_lookup(
        session.range(100).selectExpr("id", "repeat('x', 5000) AS text")
    )
    assert join in get_executed_plan(lookup(session.range(100), lookup_df, ["id"]))


@pytest.mark.parametrize(
    "table", [lake.SONGPLAYS, APPENDED_SONGPLAYS], ids=["lake", "appended"]
)
def test_month_partitioned_fact_write_does_not_shuffle(spark, table):
    output_df = apply_layout(conform_to_schema(spark.range(9), table, ["level"]), table)
    assert "Exchange" not in output_df._jdf.queryExecution().executedPlan().toString()


def test_filter_on_staged_rows_does_not_reparse_json(spark, tmp_path):
    lines_df = read_lines(spark, write_files(tmp_path, {"songs.json": ["{}"]}))
    parsed_df = parse_records(lines_df, RecordFormat.by_name(lake.SONGS))
    filtered_df = split_records(parsed_df).accepted.filter("year > 0")
    assert (
        get_executed_plan(filtered_df).count("from_json")
        == get_executed_plan(parsed_df).count("from_json")
        > 0
    )


def test_bucketed_catalog_join_does_not_shuffle(spark, sample_data):
    plan = get_executed_plan(
        queries.catalog_by_artist_layout(
            create_session(spark, NO_BROADCAST), sample_data
        )
    )
    assert "SortMergeJoin" in plan and count_shuffles(plan) == 0


def test_time_range_filter_is_pushed_down_to_sorted_fact_scan(spark, sample_data):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    df = queries.fact_sorted_range_read(
        session, sample_data, datetime(2024, 9, 1), datetime(2024, 9, 2)
    )
    assert "GreaterThanOrEqual(start_date,2024-09-01)" in get_executed_plan(df)


def test_star_wide_plays_does_not_shuffle_on_start_time(spark, sample_data):
    plan = get_executed_plan(
        queries.star_wide_plays(create_session(spark, NO_BROADCAST), sample_data)
    )
    assert (
        "hashpartitioning(user_id" in plan and "hashpartitioning(start_time" not in plan
    )
