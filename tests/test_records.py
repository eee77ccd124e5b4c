"""Test parsing JSON lines into typed rows. The malformed lines are synthetic."""

from decimal import Decimal

import pytest

from playmart.schemas import Table
from playmart.sources.tables import create_literal_df
from playmart.staging.records import (
    NOT_AN_OBJECT,
    RecordFormat,
    parse_records,
    read_path_list,
)
from tests.support import write_files

SAMPLE_TABLE = Table(
    "sample",
    {
        "name": "string",
        "small": "int",
        "big": "bigint",
        "real": "double",
        "whole": "decimal(4,0)",
    },
)
FORMATS = [RecordFormat.by_name(SAMPLE_TABLE), RecordFormat.any_case(SAMPLE_TABLE)]


def parse_column_values(spark, record_format, lines, column):
    """Return a mapping from each line to its parsed ``column`` value."""
    lines_df = create_literal_df(
        spark, [(line, line) for line in lines], "file_path string, line string"
    )
    return dict(
        parse_records(lines_df, record_format).select("file_path", column).collect()
    )


@pytest.mark.parametrize("layout", FORMATS, ids=["by_name", "any_case"])
def test_line_must_be_a_single_valid_json_object(spark, layout):
    valid_lines = [
        "{}",
        " { } ",
        '{"name": "}"}',
        '{"other": {"a": [1, {}]}}',
        '\t{"name":null}',
    ]
    invalid_lines = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "text",
        "[]",
        "[{}]",
        "[{}",
        "}",
        "{}}",
        "{}{}",
        "{},{}",
        "{} x",
        "{},",
    ]
    invalid_lines += [
        "{}]",
        "{}] [",
        '{"name": "a"',
        '{"name": "a}',
        '{"a": {"b": 1}',
        '{"name": "a",}',
        '{"name"}',
    ]
    invalid_lines += [
        "{'name': 'a'}",
        "{name: 1}",
        '{"real": NaN}',
        '{"small": 01}',
        '{"name": "a\tb"}',
        '{"name": "\\x"}',
    ]
    invalid_lines += [
        '{"name": "a", "small": tru}',
        '{"a": {}, "name": "\\x"}',
        '{"a": {}, "b": tru}',
        '"" }',
        "null }",
    ]
    expected = {
        **dict.fromkeys(valid_lines),
        **dict.fromkeys(invalid_lines, NOT_AN_OBJECT),
    }
    assert parse_column_values(spark, layout, expected, "reason") == expected


@pytest.mark.parametrize(
    "column, values",
    [
        (
            "small",
            {
                "7": 7,
                '"-7"': -7,
                "2147483648": None,
                "1.5": None,
                '""': None,
                '"n/a"': None,
                "true": None,
            },
        ),
        (
            "big",
            {
                "9223372036854775807": 2**63 - 1,
                '"2147483648"': 2**31,
                "9223372036854775808": None,
                "[1]": None,
            },
        ),
        (
            "real",
            {
                "1.25": 1.25,
                '"1e3"': 1000.0,
                "1e999": None,
                '"NaN"': None,
                '"Infinity"': None,
                '"1d"': None,
            },
        ),
        (
            "whole",
            {
                "2.5": Decimal(3),
                "-2.5": Decimal(-3),
                '"2.49"': Decimal(2),
                "9999.5": None,
            },
        ),
        (
            "name",
            {
                '" a "': " a ",
                '""': "",
                '"\\u00e9"': "é",
                "12": "12",
                "false": "false",
                '[1,"a"]': '[1,"a"]',
            },
        ),
    ],
)
def test_values_are_cast_to_column_type_or_become_null(spark, column, values):
    expected = {f'{{"{column}": {text}}}': value for text, value in values.items()}
    assert (
        parse_column_values(spark, RecordFormat.by_name(SAMPLE_TABLE), expected, column)
        == expected
    )


def test_duplicate_json_keys_use_last_value(spark):
    expected_by_line = {
        '{"name": "a", "name": "b"}': ("b", "b"),
        '{"name": "a", "NAME": "b"}': ("a", "b"),
        '{"name": "a", "Name": null}': ("a", None),
        '{"other": {"name": "a"}}': (None, None),
        '{"name": "a", "name,name": "b", "": "c"}': ("a", "a"),
        '{"NAME": "a", "small": 1, "big": 2, "real": 3, "whole": 4}': (None, "a"),
        '{"small": 1, "name": "a", "big": 2, "real": 3, "whole": 4}': ("a", "a"),
    }
    case_sensitive, case_insensitive = (
        parse_column_values(spark, record_format, expected_by_line, "name")
        for record_format in FORMATS
    )
    assert {
        line: (case_sensitive[line], case_insensitive[line]) for line in case_sensitive
    } == expected_by_line


def test_jsonpaths_map_to_columns_by_position(spark, tmp_path):
    config_dir = write_files(
        tmp_path,
        {"paths.json": ['{"jsonpaths":', """["$['a,b']", "$.n", "$.n", "$.o.n"]}"""]},
    )
    record_format = RecordFormat.by_paths(
        SAMPLE_TABLE, read_path_list(spark, f"{config_dir}/paths.json")
    )
    line = '{"a,b": "text", "a b": "other", "n": 5, "N": 6, "o": {"n": 7}, "whole": 8}'
    parsed_df = parse_records(
        create_literal_df(spark, [("file", line)], "file_path string, line string"),
        record_format,
    )
    assert tuple(parsed_df.select(*SAMPLE_TABLE.names).first()) == (
        "text",
        5,
        5,
        None,
        None,
    )


def test_rejected_row_lists_all_rule_violations(spark):
    strict_table = Table(
        "strict", SAMPLE_TABLE.columns, required=("small", "big"), max_bytes={"name": 1}
    )
    expected = {
        '{"name": "", "small": 1, "big": 1}': None,
        '{"name": "é", "big": 1}': "not_null(small),max_1_byte(name)",
    }
    assert (
        parse_column_values(
            spark, RecordFormat.by_name(strict_table), expected, "reason"
        )
        == expected
    )


@pytest.mark.parametrize("layout", FORMATS, ids=["by_name", "any_case"])
def test_string_column_preserves_numeric_literal_formatting(spark, layout):
    expected = {
        f'{{"name": {text}}}': text
        for text in ("1.50", "12345678.5", "1e999", "-2E+3", "0.1")
    }
    expected |= {
        '{"name": 1.0, "name" : 2.50, "other": [{"name": 3.50}], "x": "\\"name\\": 4.50"}': "2.50",
        '{"name": 1.50, "name": "1.5"}': "1.5",
    }
    assert parse_column_values(spark, layout, expected, "name") == expected


def test_integer_column_parses_decimal_and_exponent_notation_as_null(spark):
    assert set(
        parse_column_values(
            spark, FORMATS[0], ['{"small": 200.0}', '{"small": 2e2}'], "small"
        ).values()
    ) == {None}
