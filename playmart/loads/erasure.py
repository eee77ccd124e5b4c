"""Erase user data from stored tables, raw log lines and quarantine tables."""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, regexp_extract_all, try_element_at

from playmart.concurrency import run_concurrently
from playmart.operators.joins import lookup, materialize_lookup, union_all
from playmart.sinks import Folder
from playmart.sinks.upkeep import delete_rows

_USER_ID_PATTERN = r'(?i)"userid" *: *"?([0-9]+)'


class ErasureTarget(NamedTuple):
    """A stored table containing personal data, and the expression that gives each row's user ID."""

    table: Folder
    owner: Column


def extract_user_id(line: Column | str) -> Column:
    """Extract the last numeric userId field (case-insensitive) from a raw line, even if the line is malformed."""
    return try_element_at(
        regexp_extract_all(line, lit(_USER_ID_PATTERN)), lit(-1)
    ).try_cast("bigint")


def erase_users(users: DataFrame, targets: Sequence[ErasureTarget]) -> list[str]:
    """Delete all rows for ``users`` (a single column of IDs) from the targets, rewriting only the affected files.

    Safe to rerun after an interruption: other users' rows are never lost or duplicated. Returns the superseded files
    written by an earlier run. Their rows are no longer visible, but the caller must delete them to complete the erasure.
    """
    user_ids = users.toDF("userid")
    delete_tasks = [
        partial(delete_rows, table, user_ids, {"userid": owner})
        for table, owner in targets
    ]
    return list(chain.from_iterable(run_concurrently(users.sparkSession, delete_tasks)))


def count_rows_per_user(
    users: DataFrame, targets: Sequence[ErasureTarget]
) -> DataFrame:
    """Return (table_name, userid, row_count) per table and given user; all other rows count under a null userid."""
    user_lookup = materialize_lookup(
        users.toDF("owner")
        .filter("owner IS NOT NULL")
        .distinct()
        .withColumn("userid", col("owner"))
    )
    user_ids_with_null = user_lookup.select("userid").union(
        users.sparkSession.range(1).select(lit(None))
    )

    def build_rows_to_count(table: Folder, owner: Column) -> DataFrame:
        rows = lookup(
            table.read().select(owner.alias("owner")), user_lookup, ["owner"], "left"
        )
        padded = union_all([rows.selectExpr("userid", "1 AS row"), user_ids_with_null])
        return padded.withColumn("table_name", lit(table.table.name))

    rows = union_all(build_rows_to_count(*target) for target in targets)
    return rows.groupBy("table_name", "userid").agg(count("row").alias("row_count"))
