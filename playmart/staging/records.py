"""Parse JSON lines into typed rows.

A valid line contains exactly one JSON object. For duplicate keys, the last value is used. Numbers may be quoted, and
values that cannot be cast to the column type become null. Non-string values in string columns are stored as JSON text:
numbers keep their original literal, while arrays and objects are reserialized without whitespace. Integer columns
accept only integer literals, so ``200.0`` and ``2e2`` are treated as fractional.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    find_in_set,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    lower,
    map_keys,
    map_values,
    nullif,
    replace,
    reverse,
    size,
    substring_index,
    transform,
    when,
)

from playmart.operators.screening import (
    ValidationResult,
    violated_rule_labels,
    declared_rules,
)
from playmart.schemas import Table, inputs

NOT_AN_OBJECT = "not_an_object"

_END_SENTINEL = "playmart:end-of-line"
# Control character sequences that delimit field names and escape commas within a name.
_NEXT_NAME = "\x1f\x00\x1f"
_COMMA = "\x1e\x00\x1e"
_FIELD_MAP_TYPE = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\z"
# Matches the format Spark's parser outputs for numbers that are not plain integers.
_REFORMATTED_NUMBER_PATTERN = r'(?m)^(-?\d+\.\d+(E-?\d+)?|"-?Infinity")$'
_TOP_LEVEL_PATH = re.compile(r"\$\.([^.\[\]]+)|\$\['([^']*)'\]")


@dataclass(frozen=True)
class RecordFormat:
    """A mapping from table columns to top-level JSON fields. Unmapped columns are null."""

    table: Table
    fields: Mapping[str, str]
    ignore_case: bool = False

    @classmethod
    def by_name(cls, table: Table, source_fields: Iterable[str] = ()) -> "RecordFormat":
        """Match field names exactly. ``source_fields`` lists the fields whose case differs from the column name."""
        field_by_column = {field.lower(): field for field in source_fields}
        return cls(
            table,
            {column: field_by_column.get(column, column) for column in table.columns},
        )

    @classmethod
    def as_logged(cls, table: Table) -> "RecordFormat":
        """Match the exact field names used in the activity log and song files."""
        return cls.by_name(table, inputs.EVENT_FIELDS)

    @classmethod
    def any_case(cls, table: Table) -> "RecordFormat":
        """Match field names case-insensitively."""
        return cls(
            table,
            {column: column.lower() for column in table.columns},
            ignore_case=True,
        )

    @classmethod
    def by_paths(cls, table: Table, paths_df: DataFrame) -> "RecordFormat":
        """Map fields using (column_no, json_path) rows. Positions are 1-based; paths are ``$.name`` or ``$['name']``."""
        mapping_df = paths_df.filter(
            col("column_no").between(1, len(table.columns))
        ).select("column_no", "json_path")
        fields = {}
        for column_no, path in mapping_df.collect():
            if match := _TOP_LEVEL_PATH.fullmatch(path):
                fields[table.names[column_no - 1]] = match[match.lastindex]
        return cls(table, fields)


# Builds a table's field mapping: ``RecordFormat.as_logged``, ``RecordFormat.any_case`` or the result of ``path_list``.
JsonFormat = Callable[[Table], RecordFormat]


def path_list(paths_df: DataFrame) -> JsonFormat:
    """Return a ``JsonFormat`` that maps fields using (column_no, json_path) rows."""
    return lambda table: RecordFormat.by_paths(table, paths_df)


def read_path_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of the form ``{"jsonpaths": ["$.artist", ...]}`` as (column_no, json_path)."""
    paths_df = spark.read.json(
        path, "jsonpaths array<string>", multiLine=True, mode="FAILFAST"
    )
    return paths_df.selectExpr("posexplode(jsonpaths)").selectExpr(
        "pos + 1L AS column_no", "col AS json_path"
    )


def with_json_object(lines_df: DataFrame) -> DataFrame:
    """Add ``object``: a string map of the top-level fields in ``line``, or null if it is not exactly one JSON object.

    The map preserves field order and duplicate keys. Spark's parser ignores trailing content after the first value.
    A line that ends at its first closing brace cannot have any, so it is parsed directly. Other lines are wrapped in
    an array with a sentinel element, which must be parsed immediately after the object.
    """
    parsed_map = from_json("line", _FIELD_MAP_TYPE, _STRICT_JSON_OPTIONS)
    parsed_array = from_json(
        concat(lit("["), "line", lit(f',{{"{_END_SENTINEL}":""}}]')),
        f"array<{_FIELD_MAP_TYPE}>",
        _STRICT_JSON_OPTIONS,
    )
    ends_at_first_brace = concat(substring_index("line", "}", 1), lit("}")) == col(
        "line"
    )
    items = when(
        ends_at_first_brace, array(parsed_map, create_map(lit(_END_SENTINEL), lit("")))
    ).otherwise(parsed_array)
    # Using explode prevents the optimizer from inlining the parse expression into every downstream filter.
    parsed_df = lines_df.withColumn("_items", explode(array(items)))
    is_single_object = (size("_items") == 2) & (get("_items", 1)[_END_SENTINEL] == "")
    return parsed_df.select(
        *lines_df.columns, when(is_single_object, get("_items", 0)).alias("object")
    )


def extract_raw_fields(lines_df: DataFrame, layout: RecordFormat) -> DataFrame:
    """Add ``is_object`` and, for each table column, the raw string value of its JSON field.

    Most lines have exactly the expected fields in order. For the rest, each field is looked up in a reversed,
    comma-separated list of keys. Searching arrays would make the generated code too large for the JVM to compile.
    """
    expected_fields = list(dict.fromkeys(layout.fields.values()))
    names = concat_ws(_NEXT_NAME, reverse(map_keys("object")))
    names_csv = replace(
        replace("_names", lit(","), lit(_COMMA)), lit(_NEXT_NAME), lit(",")
    )
    objects_df = (
        with_json_object(lines_df)
        .withColumns(
            {
                "_names": lower(names) if layout.ignore_case else names,
                "_values": map_values("object"),
            }
        )
        .withColumn(
            "_list",
            when(
                col("_names") != _NEXT_NAME.join(reversed(expected_fields)), names_csv
            ),
        )
    )

    def get_raw_value(field: str | None) -> Column:
        if field is None:
            return lit(None).cast("string")
        position = size("_values") - find_in_set(
            lit(field.replace(",", _COMMA)), col("_list")
        )
        return get("_values", coalesce(position, lit(expected_fields.index(field))))

    raw_values = [
        get_raw_value(layout.fields.get(column)).alias(column)
        for column in layout.table.columns
    ]
    extracted_df = objects_df.select(
        *lines_df.columns, isnotnull("_values").alias("is_object"), *raw_values
    )
    return _restore_number_literals(extracted_df, layout)


def _restore_number_literals(df: DataFrame, layout: RecordFormat) -> DataFrame:
    """Restore the original literal from ``line`` wherever the parser reformatted a number in a string column.

    Nearly all lines skip the regex search, which loops over the fields to keep the generated code small.
    """
    fields = {
        name: field
        for name, field in layout.fields.items()
        if layout.table.columns[name] == "string"
    }
    if not fields:
        return df
    # Signs and digits sort before a colon.
    needs_restore = (least(lit(":"), *fields) < ":") & concat_ws("\n", *fields).rlike(
        _REFORMATTED_NUMBER_PATTERN
    )
    patterns = lit(
        [_last_number_pattern(field, layout.ignore_case) for field in fields.values()]
    )
    literals = transform(
        patterns,
        lambda pattern: nullif(
            call_function("regexp_extract", "line", pattern), lit("")
        ),
    )
    restored_columns = {
        name: coalesce(get("_numbers", i), name) for i, name in enumerate(fields)
    }
    return (
        df.withColumn("_numbers", when(needs_restore, literals))
        .withColumns(restored_columns)
        .drop("_numbers")
    )


def _last_number_pattern(field: str, ignore_case: bool) -> str:
    """Build a regex that captures a top-level field's last value if numeric, skipping up to four levels of nesting."""
    string_re = r'"(?:[^"\\]++|\\.)*+"'
    nested_re = "(?!)"
    for _ in range(4):
        nested_re = rf'[\[{{](?:[^"\[\]{{}}]++|{string_re}|{nested_re})*+[\]}}]'
    field_re = rf'(?{"i" * ignore_case}:"\Q{field}\E")\s*:\s*([-+.\deE]*)'
    return rf'^\s*\{{(?:{field_re}|[^"\[\]{{}}]++|{string_re}|{nested_re})*+\}}'


def try_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column to ``data_type``, or null if invalid. Decimals round half away from zero."""
    quoted_column = f"`{column}`"
    if data_type == "string":
        return quoted_column
    pattern = (
        _INTEGER_PATTERN
        if data_type in ("tinyint", "smallint", "int", "bigint")
        else _NUMBER_PATTERN
    )
    cast_sql = f"try_cast(IF({quoted_column} RLIKE r'{pattern}', {quoted_column}, NULL) AS {data_type})"
    return (
        f"nullif(nullif({cast_sql}, double('inf')), double('-inf'))"
        if data_type == "double"
        else cast_sql
    )


def parse_records(lines_df: DataFrame, layout: RecordFormat) -> DataFrame:
    """Replace ``line`` with typed columns, and populate ``reason`` and ``record`` for rows that fail validation."""
    cast_exprs = [
        f"{try_cast_sql(name, data_type)} AS `{name}`"
        for name, data_type in layout.table.columns.items()
    ]
    violations = nullif(violated_rule_labels(declared_rules(layout.table)), lit(""))
    return (
        extract_raw_fields(lines_df, layout)
        .selectExpr(*lines_df.columns, "is_object", *cast_exprs)
        .withColumn(
            "reason", when(col("is_object"), violations).otherwise(NOT_AN_OBJECT)
        )
        .withColumn("record", when(isnotnull("reason"), col("line")))
        .drop("line", "is_object")
    )


def split_records(parsed_df: DataFrame) -> ValidationResult:
    """Split ``parse_records`` output into accepted and rejected rows. Cache the input first if both are used."""
    return ValidationResult(
        accepted=parsed_df.filter("reason IS NULL").drop("reason", "record"),
        rejected=parsed_df.filter("reason IS NOT NULL").select(
            "file_path", "record", "reason"
        ),
    )
