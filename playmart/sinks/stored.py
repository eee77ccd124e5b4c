"""Shared load logic for stored tables: column mapping, type casting, constraint checks and file layout."""

import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from enum import Enum
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode, when

from playmart import filesystem
from playmart.operators.numbering import get_next_id
from playmart.operators.screening import declared_rules
from playmart.schemas import Table
from playmart.sinks.layout import apply_layout
from playmart.sources.tables import create_literal_df

# Spark's directory name for null partition values, and the characters it escapes in other values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


class LoadMode(Enum):
    """Whether a load overwrites its target or appends to it."""

    RELOAD = "overwrite"
    APPEND = "append"


def isolated_attempt_options() -> dict[str, str]:
    """Return the write option that gives a job its own staging directory for uncommitted output.

    By default, all jobs writing to a table share one, so an append would also commit files left by a crashed job.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def subfolder(table_path: str, partition: Mapping[str, object]) -> str:
    """Return the Hive-style directory path of ``partition`` under ``table_path``."""
    return "/".join(
        [
            table_path,
            *(
                f"{column}={_encode_partition_value(value)}"
                for column, value in partition.items()
            ),
        ]
    )


def _encode_partition_value(value: object) -> str:
    return (
        _NULL_PARTITION
        if value is None
        else _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    )


def parse_partition_value(partition_path: Column, column: str) -> Column:
    """Extract a partition value as a string from a path built by ``subfolder``, preserving literal plus signs."""
    encoded_value = regexp_extract(partition_path, f"/{re.escape(column)}=([^/]*)", 1)
    return when(
        encoded_value != _NULL_PARTITION,
        url_decode(replace(encoded_value, lit("+"), lit("%2B"))),
    )


def rename_by_position(
    df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Rename the columns of ``df`` by position. ``columns`` must name one distinct table column for each."""
    if unknown_columns := [name for name in columns if name not in table.columns]:
        raise ValueError(
            f"Table {table.name} has no column {', '.join(unknown_columns)}."
        )
    if not len(df.columns) == len(columns) == len(set(columns)):
        raise ValueError(
            f"{len(df.columns)} values need as many different columns, not {', '.join(columns)}."
        )
    return df.toDF(*columns)


def conform_to_schema(
    df: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Project and cast ``df`` to the schema of ``table``. A constraint violation fails the write.

    If ``columns`` is given, values are mapped by position and omitted columns are null. Otherwise they map by name.
    """
    if columns is None:
        columns = [name for name in table.columns if name != table.unique_id]
    else:
        df = rename_by_position(df, table, columns)
    cast_exprs = {
        name: (
            f"CAST(`{name}` AS {data_type})"
            if name in columns
            else f"CAST(NULL AS {data_type})"
        )
        for name, data_type in table.columns.items()
    }
    df = df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in cast_exprs.items()))

    validated_exprs = {name: f"`{name}`" for name in table.columns}
    for rule in declared_rules(table):
        error_expr = f"raise_error('{table.name}.{rule.column} breaks {rule.name}')"
        validated_exprs[rule.column] = (
            f"IF({rule.broken}, {error_expr}, {validated_exprs[rule.column]})"
        )
    return df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in validated_exprs.items())
    )


class StoredTable(ABC):
    """Base class for a table with a declared schema and data files under ``path``."""

    path: str

    def __init__(self, spark: SparkSession, table: Table):
        self.spark = spark
        self.table = table

    def load(
        self,
        df: DataFrame,
        mode: LoadMode = LoadMode.RELOAD,
        columns: Sequence[str] | None = None,
        partition: Mapping[str, object] | None = None,
    ) -> None:
        """Insert ``df``, mapping values by position into ``columns`` if given and otherwise by name.

        If ``partition`` is given, only that partition is written and ``df`` omits its columns. Overwriting the
        partition for a run or batch acts as an idempotent append.
        """
        partition = partition or {}
        target = self.table.within(partition)
        keeps_existing_rows = partition or mode is LoadMode.APPEND
        first_id = (
            self.next_id(target.unique_id)
            if target.unique_id and keeps_existing_rows
            else 0
        )
        self.note_next_id(None)
        self._write(
            apply_layout(conform_to_schema(df, target, columns), target, first_id),
            mode,
            partition,
        )

    def adopt(
        self, source_dir: str, mode: LoadMode, partition: Mapping[str, object]
    ) -> None:
        """Move Parquet files that already match the table definition into place. ``source_dir`` need not exist."""
        target_dir = subfolder(self.path, partition)
        if mode is LoadMode.RELOAD and filesystem.exists(self.spark, f"{target_dir}/*"):
            self.empty(partition)
        filesystem.move_contents(self.spark, source_dir, target_dir)

    def empty(self, partition: Mapping[str, object] | None = None) -> None:
        """Truncate the table, or one partition, by overwriting it with an empty DataFrame."""
        self.load(
            create_literal_df(self.spark, [], self.table.ddl),
            LoadMode.RELOAD,
            partition=partition,
        )

    def next_id(self, column: str) -> int:
        """Return the smallest ID greater than all existing values in ``column``."""
        return get_next_id(self.read(), column)

    def note_next_id(self, next_id: int | None) -> None:
        """Cache the next ID to avoid a table scan. Every load first invalidates the cache by passing None."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current rows using the declared schema."""

    def read_since(self, start_date: date) -> DataFrame:
        """Read partitions on or after ``start_date``. The first partition column must be a date."""
        return self.read().filter(col(self.table.partition_by[0]) >= start_date)

    def read_partitions(self, partitions: Iterable[Mapping[str, object]]) -> DataFrame:
        """Read the given partitions, each specified by values for the leading partition columns."""
        partition_filters = (
            [col(name).eqNullSafe(value) for name, value in partition.items()]
            for partition in partitions
        )
        return self.read().filter(
            reduce(
                or_,
                (reduce(and_, predicates) for predicates in partition_filters),
                lit(False),
            )
        )

    @abstractmethod
    def _write(
        self, rows: DataFrame, mode: LoadMode, partition: Mapping[str, object]
    ) -> None:
        """Write rows that already conform to the table's schema and layout."""
