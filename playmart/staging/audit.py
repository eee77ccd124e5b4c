"""Data quality reports for upstream producers: malformed, unexpected, duplicate, late and missing records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    datediff,
    explode,
    expr,
    lit,
    regexp_replace,
    when,
)

from playmart.functions import clock
from playmart.operators.joins import union_all
from playmart.operators.repeats import fingerprint
from playmart.operators.sequence import with_previous
from playmart.schemas import inputs
from playmart.staging.records import (
    NOT_AN_OBJECT,
    RecordFormat,
    try_cast_sql,
    extract_raw_fields,
    with_json_object,
)
from playmart.workspace import materialize

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Infer each JSON value's type from its first character, after strings have been prefixed with "s".
_JSON_TYPE_PREDICATES = {
    "strings": "initial = 's'",
    "numbers": "initial NOT IN ('s', 't', 'f', '{', '[')",
    "booleans": "initial IN ('t', 'f')",
    "nested": "initial IN ('{', '[')",
    "nulls": "initial IS NULL",
}
_ITEMS_PER_BUCKET = 2**18


def load_errors(
    lines_df: DataFrame, layout: RecordFormat, max_text_bytes: int = 256
) -> DataFrame:
    """Return one row per error that would fail a strict load, with the input columns, ``field`` and ``reason``.

    A line that is not a JSON object yields one error, with field ``*``. Missing, null and empty values are not errors.
    """
    checks = [("NOT is_object", "*", NOT_AN_OBJECT)]
    for column, field in layout.fields.items():
        data_type = layout.table.columns[column]
        if data_type == "string":
            checks.append(
                (f"octet_length(`{column}`) > {max_text_bytes}", field, "too_long")
            )
        else:
            checks.append(
                (
                    f"`{column}` != '' AND {try_cast_sql(column, data_type)} IS NULL",
                    field,
                    "bad_number",
                )
            )
    errors = array(
        *(
            when(expr(cond), array(lit(field), lit(reason)))
            for cond, field, reason in checks
        )
    )
    return (
        extract_raw_fields(lines_df, layout)
        .select(*lines_df.columns, explode(array_compact(errors)).alias("fault"))
        .selectExpr(*lines_df.columns, "fault[0] AS field", "fault[1] AS reason")
    )


def field_inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count values by JSON type for each source and top-level field, along with the objects missing that field."""
    # The parser does not distinguish "1" from 1, so first prefix every JSON string, including keys, with "s".
    tagged_df = union_all(
        df.select(
            lit(source).alias("source"),
            regexp_replace("line", _JSON_STRING, '"s$1"').alias("line"),
        )
        for source, df in sources.items()
    )
    # There are few distinct object schemas, so aggregate by schema before exploding the fields.
    by_schema = with_json_object(tagged_df).groupBy(
        "source",
        expr("reverse(map_keys(object)) AS names"),
        expr(
            "reverse(transform(map_values(object), text -> left(text, 1))) AS initials"
        ),
    )
    # A null sentinel field represents the object itself, so objects are counted in the same pass.
    occurrences_df = (
        by_schema.count()
        .withColumn("field", expr("explode(array_append(array_distinct(names), NULL))"))
        .withColumn(
            "initial", expr("get(initials, int(array_position(names, field)) - 1)")
        )
    )
    type_counts = [
        expr(f"sum(IF({cond}, count, 0)) AS {name}")
        for name, cond in _JSON_TYPE_PREDICATES.items()
    ]
    counts_df = occurrences_df.groupBy("source", "field").agg(
        F.sum("count").alias("present"), *type_counts
    )
    counts_df = materialize(counts_df, "field_counts")
    source_totals_df = counts_df.filter("field IS NULL").selectExpr(
        "source", "present AS objects"
    )
    return (
        counts_df.filter("field IS NOT NULL")
        .join(broadcast(source_totals_df), "source")
        .withColumns(
            {"field": expr("substr(field, 2)"), "absent": expr("objects - present")}
        )
        .drop("objects", "present")
    )


def delivery_report(events_df: DataFrame) -> DataFrame:
    """Count new events, duplicates and late-arriving new events for each ``log_date``."""
    fingerprints_df = events_df.select(
        "log_date", "ts", *fingerprint(inputs.EVENTS.names)
    )
    first_seen_df = fingerprints_df.groupBy(*fingerprints_df.columns[1:]).agg(
        F.min("log_date").alias("log_date")
    )
    new_events_df = first_seen_df.select(
        "log_date",
        lit(True).alias("is_new"),
        datediff("log_date", clock.utc_date("ts")).alias("delay"),
    )
    delivered_df = events_df.select("log_date", lit(False).alias("is_new"))
    return (
        union_all([new_events_df, delivered_df])
        .groupBy("log_date")
        .agg(
            expr("count_if(NOT is_new) AS delivered_rows"),
            expr("count_if(is_new) AS new_events"),
            expr("count_if(NOT is_new) - count_if(is_new) AS repeated_rows"),
            expr("count_if(delay > 0) AS late_events"),
            expr("greatest(max(delay), 0) AS max_delay_days"),
        )
    )


def item_gaps(events_df: DataFrame) -> DataFrame:
    """Find gaps between 0 and each session's highest item number, which indicate events lost before staging.

    Item numbers are packed into 64-bit bitmaps before the shuffle, so most sessions are shuffled as a single row.
    """
    bitmaps_df = (
        events_df.filter("sessionid IS NOT NULL AND iteminsession >= 0")
        .groupBy(
            col("sessionid").alias("session_id"),
            expr("iteminsession - iteminsession % 64 AS base"),
        )
        .agg(
            expr("bit_or(shiftleft(1L, iteminsession % 64)) AS bits"),
            F.max("iteminsession").alias("top"),
        )
    )
    present_items_sql = (
        "filter(sequence(base, top), item -> getbit(bits, item - base) = 1)"
    )
    previous_item_sql = "coalesce(get(items, place - 1), previous.top, -1)"
    return (
        with_previous(
            bitmaps_df, ["session_id"], ["top"], expr(f"base div {_ITEMS_PER_BUCKET}")
        )
        .withColumn("items", expr(present_items_sql))
        .selectExpr("*", "posexplode(items) AS (place, item)")
        .selectExpr(
            "session_id",
            f"{previous_item_sql} + 1 AS first_missing",
            "item - 1 AS last_missing",
        )
        .withColumn("missing_events", expr("bigint(last_missing) - first_missing + 1"))
        .filter("missing_events > 0")
    )
