"""Consecutive row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number

from playmart.sources.tables import create_literal_df
from playmart.workspace import materialize


def number_rows(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Prepend a column of consecutive ids beginning at ``start``. Sorted input is numbered in sort order.

    The rows are materialized once; a row's id is then its index within its file plus the row count of the preceding
    files. Ids are therefore stable across task retries. Only one count per file is
    collected and broadcast.
    """
    materialized = materialize(df, "numbered").selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _position"
    )
    row_counts = dict(materialized.groupBy("_file").count().collect())
    # Files are named part-<partition number>-...
    files = sorted(
        row_counts, key=lambda file: (int(file.split("-")[1]), len(file), file)
    )
    offset_rows = zip(
        files, accumulate((row_counts[file] for file in files), initial=start)
    )
    offsets = create_literal_df(
        df.sparkSession, offset_rows, "_file string, _offset bigint"
    )
    with_offsets = materialized.join(broadcast(offsets), "_file")
    return with_offsets.select(
        (col("_offset") + col("_position")).alias(id_col), *df.columns
    )


def number_groups(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Assign consecutive ids from 0 to distinct rows, group by group in ``keys`` order, without materializing them.

    Keys must not be null. Each group is sorted by one task, and one count per group is broadcast, so groups should hold
    about a million rows. Rows within a group are totally ordered, so ids are stable across task retries.
    """
    group_offset = F.sum("count").over(Window.orderBy(*keys)) - col("count")
    offsets = df.groupBy(*keys).count().select(*keys, group_offset.alias("_before"))
    sort_cols = [column for column in df.columns if column not in keys]
    ranked = df.withColumn(
        "_place", row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols)) - 1
    )
    return ranked.join(broadcast(offsets), list(keys)).selectExpr(
        f"_before + _place AS `{id_col}`", *df.columns
    )


def get_next_id(table: DataFrame, id_col: str) -> int:
    """Return the next id for a stored column of unique non-negative ids, or 0 if the table is empty.

    The maximum id is at least the row count minus one. Parquet footers provide that count, and their statistics then
    prune every row group with smaller ids, so no data is scanned if the ids have no gaps.
    """
    row_count = table.count()
    max_id = (
        table.filter(col(id_col) >= row_count).agg(F.max(id_col)).first()[0]
        if row_count
        else None
    )
    return row_count if max_id is None else max_id + 1
