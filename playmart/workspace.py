"""Scratch storage that survives executor loss.

Data is written under the shared folder set by ``spark.checkpoint.dir``, in one subfolder per Spark application.
Results are read from there, so it is not cleaned up automatically: apply the same retention as for Spark checkpoints.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import folder_registry


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for folders and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder_path(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path owned by this run, under the shared folder by default."""
    parent = (
        parent
        or f"{get_shared_folder(spark)}/playmart-{spark.sparkContext.applicationId}"
    )
    return folder_registry.claim(f"{parent}/{generate_unique_name(prefix)}")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    Like a checkpoint, this truncates the lineage. It also enables downstream column pruning and
    lets Spark choose join strategies from the actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
