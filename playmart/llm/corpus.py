"""Shared Spark helpers for corpus operators: input normalization, materialization and joins back to the texts."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    char_length,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    to_json,
    xxhash64,
)

from playmart.concurrency import get_target_parallelism
from playmart.operators.joins import broadcast_limit, lookup, estimate_table_bytes
from playmart.operators.ranking import first_row
from playmart.shipping import ship_package
from playmart.workspace import materialize

DEFAULT_BROADCAST_BYTES = 32 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_text_rows(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return (doc_id, text, row) for every input row. Null text becomes empty, and ``row`` holds all input columns.

    Also ships the package to the executors and limits Arrow batches to 4 MiB, unless the session already sets a size.
    Both the JVM and Python hold each batch in memory, and Spark's default is sixteen times as large.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4m")
    )
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        coalesce(col(text_column).cast("string"), lit("")).alias("text"),
        struct("*").alias("row"),
    )


class Corpus:
    """Documents with unique, non-null ids, for operators that reference documents by id.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the one whose text sorts last.
    The duplicate check shuffles only the id column.
    """

    def __init__(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ):
        df = prepare_text_rows(docs, id_column, text_column).filter(
            "doc_id IS NOT NULL"
        )
        self.spark = docs.sparkSession
        self.count, max_rows_per_id = (
            df.groupBy("doc_id").count().agg(count("*"), F.max("count")).first()
        )
        if self.count and max_rows_per_id > 1:
            df = stored(
                first_row(df, ["doc_id"], [desc("text"), to_json("row")]), "documents"
            )
        self.rows = df
        self.texts = df.select("doc_id", "text")

    @cached_property
    def text_bytes(self) -> int:
        """Total size of all texts in UTF-8 bytes."""
        return self.texts.agg(F.sum(octet_length("text"))).first()[0] or 0


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as a write completes.

    Otherwise the files remain until the next garbage collection, and shuffle data from every step accumulates on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, clean up its shuffle files, and read it back."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is below the broadcast threshold."""
    return size_bytes < broadcast_limit(spark, DEFAULT_BROADCAST_BYTES)


def join_by_doc_id(
    texts: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``texts`` on doc_id.

    The results are materialized to estimate their size. If small enough, they are broadcast to avoid shuffling the
    texts; otherwise a shuffle hash join is used.
    """
    results = stored(results, "findings")
    strategy = (
        "broadcast"
        if fits_broadcast(texts.sparkSession, estimate_table_bytes(results))
        else "shuffle_hash"
    )
    return texts.join(results.hint(strategy), "doc_id", how)


def join_spans(texts: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Like ``join_by_doc_id``, but always shuffles: span lists for much of the corpus are too large to broadcast."""
    return texts.join(stored(spans, "spans").hint("shuffle_hash"), "doc_id", how)


def sort_for_determinism(texts: DataFrame) -> DataFrame:
    """Sort each partition by doc_id, for tasks whose shuffle output depends on how documents are batched.

    After an executor loss, a task may be retried when part of its output has already been consumed, so both attempts
    must produce identical output.
    """
    return texts.sortWithinPartitions("doc_id")


def assign_blocks(
    df: DataFrame, key: str, unit_column: str, weight: Column, target_weight: int
) -> DataFrame:
    """Split each ``key`` group into blocks of about ``target_weight``, adding ``blocks`` (count) and ``block`` (index).

    Rows with the same ``unit_column`` value share a block. A group of any size can then be collected block by block.
    """
    block_counts = df.groupBy(key).agg(
        greatest(ceil(F.sum(weight) / target_weight), lit(1)).alias("blocks")
    )
    return lookup(df, block_counts, [key]).withColumn(
        "block", pmod(xxhash64(unit_column), col("blocks"))
    )


def choose_partition_count(spark: SparkSession, num_work_units: int) -> int:
    """Return a count of one partition per work unit, capped at four times the session's target parallelism."""
    return min(num_work_units, 4 * get_target_parallelism(spark))


def group_round_robin(df: DataFrame, group_column: str, num_groups: int) -> GroupedData:
    """Group by an integer column with values below ``num_groups``.

    Unlike hash partitioning, this distributes the groups evenly across tasks.
    """
    return df.repartitionById(
        choose_partition_count(df.sparkSession, num_groups), group_column
    ).groupBy(group_column)


def lot(*columns: str) -> Column:
    """Hash ``columns`` to a value in [0, 1) for deterministic sampling, independent of partitioning and retries."""
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def sample_excerpt(num_chars: Column) -> Column:
    """Extract ``num_chars`` characters of ``text`` at a hash-based offset, since documents often start alike."""
    num_offsets = greatest(char_length("text") - num_chars + 1, lit(1))
    return substring(
        "text", pmod(xxhash64("text"), num_offsets).cast("int") + 1, num_chars
    )
