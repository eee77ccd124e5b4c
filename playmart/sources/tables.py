"""Read tables with explicit schemas, which avoids a schema inference job and pins the column types."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.schemas import Table, inputs
from playmart.sources.raw_files import UNLIMITED_FILE_AGE


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table's ``NAME.parquet`` file or folder from ``data_dir``."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_table_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream rows from Parquet files as they are added to ``folder``."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(folder)
    )


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged activity log, with one row per delivered event."""
    return read_table(spark, data_dir, inputs.STAGING_EVENTS)


def read_staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged song catalogue, with one row per delivered record."""
    return read_table(spark, data_dir, inputs.STAGING_SONGS)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with ``tables`` exposed as CTEs. The names are scoped to the query, so concurrent runs are safe."""
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({escaped_query}\n)", **tables)
