"""Reports that show which values fail a check. They can be large, so they are returned as DataFrames, not collected."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    every,
    expr,
    isnull,
    lit,
    some,
    when,
    zeroifnull,
)

from playmart.operators.joins import union_all
from playmart.operators.screening import Rule
from playmart.sources.tables import create_literal_df
from playmart.star.events import filter_not_null
from playmart.workspace import materialize


def union_with_labels(label_column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports that share a schema, prepending ``label_column`` with each report's name."""
    return union_all(
        report.select(lit(name).alias(label_column), "*")
        for name, report in reports.items()
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Count the non-null values per column in a single scan. A column passes if it has at least one."""
    counts = df.selectExpr(
        "count(*) AS _rows", *(f"count(`{name}`) AS `{name}`" for name in df.columns)
    )
    return counts.unpivot("_rows", df.columns, "column_name", "filled_rows").selectExpr(
        "column_name", "_rows AS row_count", "filled_rows", "filled_rows > 0 AS passed"
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys. ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows."""
    return (
        filter_not_null(df, key)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .selectExpr(f"string({key}) AS key_value", "row_count", "distinct_rows")
    )


def accepted_values_report(
    df: DataFrame, allowed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Classify each observed or allowed string value as expected, missing or unexpected, with a per-column pass flag."""
    observed = df.unpivot([], list(allowed), "column_name", "value").withColumn(
        "is_row", lit(True)
    )
    allowed_rows = [
        (column, value, False) for column, values in allowed.items() for value in values
    ]
    status = (
        when(every("is_row"), "unexpected")
        .when(some("is_row"), "expected")
        .otherwise("missing")
    )
    value_counts = (
        observed.union(
            create_literal_df(
                df.sparkSession,
                allowed_rows,
                "column_name string, value string, is_row boolean",
            )
        )
        .groupBy("column_name", "value")
        .agg(count_if("is_row").alias("row_count"), status.alias("status"))
    )
    value_counts = materialize(value_counts, "value_counts")
    column_results = value_counts.groupBy("column_name").agg(
        expr("every(status = 'expected') AS check_passed")
    )
    return value_counts.join(broadcast(column_results), "column_name")


def orphan_keys(
    fact: DataFrame, foreign_key: str, dimension: DataFrame, dimension_key: str
) -> DataFrame:
    """Return the non-null foreign keys missing from the dimension, with their fact row counts and time ranges."""
    fact_keys = (
        filter_not_null(fact, foreign_key)
        .groupBy(col(foreign_key).alias("key_value"))
        .agg(
            count("*").alias("fact_rows"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )
    dim_keys = dimension.select(col(dimension_key).alias("key_value")).distinct()
    return fact_keys.join(dim_keys, "key_value", "left_anti").withColumn(
        "key_value", col("key_value").cast("string")
    )


def violation_counts(rejected: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the quarantined rows that violate each rule, and those that violate only that rule."""
    violations = rejected.selectExpr(
        "explode(split(reason, ',')) AS label", "NOT contains(reason, ',') AS is_sole"
    )
    counts = violations.groupBy("label").agg(
        count("*").alias("found"), count_if("is_sole").alias("sole")
    )
    rule_rows = [(rule.name, rule.column, rule.label) for rule in rules]
    return (
        create_literal_df(
            rejected.sparkSession,
            rule_rows,
            "rule string, column_name string, label string",
        )
        .join(counts, "label", "left")
        .selectExpr(
            "rule",
            "column_name",
            "coalesce(found, 0) AS violations",
            "coalesce(sole, 0) AS sole_violations",
            "found IS NULL AS passed",
        )
    )


def delivery_volumes(
    df: DataFrame, date_col: str, history_days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Compare each day's row count with the median of the deliveries in the previous ``history_days`` days.

    A has-data check still passes on old rows when today's delivery is missing or truncated. This report marks a day as
    ``missing`` if it has no rows, ``low`` or ``high`` if it deviates by more than ``factor``, and ``normal`` otherwise.
    """
    counts = materialize(df.groupBy(date_col).count(), "delivery_sizes")
    calendar = counts.selectExpr(
        f"sequence(min({date_col}), max({date_col})) AS days"
    ).selectExpr(f"explode(days) AS {date_col}")
    daily_stats = (
        counts.withColumn("age", expr(f"explode(sequence(0, {history_days}))"))
        .groupBy(date_add(date_col, col("age")).alias(date_col))
        .agg(
            expr("max(IF(age = 0, count, NULL)) AS found"),
            expr("median(IF(age > 0, count, NULL)) AS usual_rows"),
        )
    )
    ratio = col("found") / col("usual_rows")
    status = (
        when(isnull("found"), "missing")
        .when(ratio < 1 / factor, "low")
        .when(ratio > factor, "high")
    )
    return calendar.join(daily_stats, date_col, "left").select(
        date_col,
        zeroifnull("found").alias("row_count"),
        "usual_rows",
        status.otherwise("normal").alias("status"),
    )


def attribute_conflicts(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's conflicting attributes, with the row count of the most frequent value. Null counts as a value."""
    variants = (
        filter_not_null(df, key)
        .groupBy(key, *attributes)
        .agg(count("*").alias("copies"))
    )
    string_casts = [f"string({name}) AS {name}" for name in attributes]
    return (
        variants.selectExpr(f"string({key}) AS key_value", "copies", *string_casts)
        .unpivot(["key_value", "copies"], list(attributes), "attribute", "value")
        .groupBy("key_value", "attribute", "value")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("key_value", "attribute")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("copies").alias("source_rows"),
            F.max("copies").alias("majority_rows"),
        )
        .filter("distinct_values > 1")
    )
