"""Quarantine rows that violate NOT NULL or length constraints instead of failing the load."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, struct, to_json

from playmart.schemas import Table


class Rule(NamedTuple):
    """A single-column constraint. ``broken`` is a SQL predicate that is true on violation and never null."""

    name: str
    column: str
    broken: str

    @property
    def label(self) -> str:
        """The label that identifies this rule in a quarantine table."""
        return f"{self.name}({self.column})"


class ValidationResult(NamedTuple):
    """The rows that pass all rules, and the rejected rows as (file_path, record, reason)."""

    accepted: DataFrame
    rejected: DataFrame


def not_null(columns: Iterable[str]) -> list[Rule]:
    """Build a NOT NULL rule for each column. Empty strings are valid."""
    return [Rule("not_null", column, f"`{column}` IS NULL") for column in columns]


def max_bytes(limit: int, columns: Iterable[str]) -> list[Rule]:
    """Build rules requiring each column to be null or at most ``limit`` bytes long in UTF-8."""
    name = "max_1_byte" if limit == 1 else f"max_{limit}_bytes"
    return [
        Rule(name, column, f"coalesce(octet_length(`{column}`), 0) > {limit}")
        for column in columns
    ]


def declared_rules(table: Table) -> list[Rule]:
    """Build rules for the table's declared NOT NULL and length constraints."""
    length_rules = [
        rule
        for column, limit in table.max_bytes.items()
        for rule in max_bytes(limit, [column])
    ]
    return not_null(table.required) + length_rules


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if the row violates any rule."""
    return expr(" OR ".join(rule.broken for rule in rules) or "false")


def violated_rule_labels(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated labels of all rules the row violates, or an empty string if there are none."""
    return concat_ws(
        ",", *(expr(f"IF({rule.broken}, '{rule.label}', NULL)") for rule in rules)
    )


def validate_rows(df: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Split ``df`` into accepted and rejected rows. Each reject appears once, as JSON, with all its violations."""
    is_invalid = violates_any(rules)
    rejected_df = df.filter(is_invalid).select(
        lit(None).cast("string").alias("file_path"),
        to_json(struct("*")).alias("record"),
        violated_rule_labels(rules).alias("reason"),
    )
    return ValidationResult(df.filter(~is_invalid), rejected_df)
