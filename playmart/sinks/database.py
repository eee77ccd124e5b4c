"""Parquet tables registered in a database of the Spark session catalog."""

import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem
from playmart.schemas import Table
from playmart.sinks.stored import LoadMode, StoredTable, isolated_attempt_options
from playmart.workspace import new_folder_path, generate_unique_name

# Serialize inserts per table: concurrent inserts share a staging directory, which the first to finish deletes.
_insert_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(
    static_values: Mapping[str, object], columns: Iterable[str]
) -> str:
    parts = (
        _quote_identifier(name)
        + (f" = {_quote_literal(static_values[name])}" if name in static_values else "")
        for name in columns
    )
    return f"PARTITION ({', '.join(parts)})" if static_values else ""


class DatabaseTable(StoredTable):
    """A catalog table. ``full_name`` is its quoted, database-qualified SQL identifier."""

    def __init__(self, spark: SparkSession, database: str, table: Table):
        super().__init__(spark, table)
        self.full_name = (
            f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"
        )

    @cached_property
    def path(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name}").collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def create(self, location: str | None = None) -> None:
        """Create the table if it does not exist: external if ``location`` is given, otherwise managed and empty."""
        partition_columns = ", ".join(map(_quote_identifier, self.table.partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({self.table.ddl}) USING parquet {partition_clause} {location_clause}"
        )
        if location and partition_columns:
            self.spark.catalog.recoverPartitions(self.full_name)

    def drop(self) -> None:
        """Drop the table and its data, if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def read(self) -> DataFrame:
        return self.spark.table(self.full_name).select(*self.table.names)

    def adopt(
        self, source_dir: str, mode: LoadMode, partition: Mapping[str, object]
    ) -> None:
        super().adopt(source_dir, mode, partition)
        if partition:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {_partition_clause(partition, partition)}"
            )
        self.spark.catalog.refreshTable(self.full_name)

    def _write(
        self, rows: DataFrame, mode: LoadMode, partition: Mapping[str, object]
    ) -> None:
        insert_mode = "OVERWRITE" if mode is LoadMode.RELOAD else "INTO"
        write_options = {
            "partitionOverwriteMode": "static",
            **isolated_attempt_options(),
        }
        options_sql = ", ".join(
            f"{_quote_literal(name)} = {_quote_literal(value)}"
            for name, value in write_options.items()
        )
        target = f"{self.full_name} WITH ({options_sql}) {_partition_clause(partition, self.table.partition_by)}"
        columns = ", ".join(map(_quote_identifier, rows.columns))
        insert_sql = f"INSERT {insert_mode} {target} ({columns})".replace(
            "{", "{{"
        ).replace("}", "}}")
        with _insert_locks[self.full_name]:
            self.spark.sql(insert_sql + " SELECT * FROM {rows}", rows=rows)


class Database:
    """A catalog database, created if missing. ``database[table]`` returns the ``DatabaseTable`` for a definition."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Database":
        """Create an empty, uniquely named database in the shared working directory."""
        return cls(spark, generate_unique_name(label), new_folder_path(spark, label))

    def __getitem__(self, table: Table) -> DatabaseTable:
        return DatabaseTable(self.spark, self.name, table)

    def existing(self, name: str) -> DatabaseTable:
        """Return an existing table, using the schema and partitioning recorded in the catalog."""
        columns = self.spark.catalog.listColumns(
            f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"
        )
        partition_columns = tuple(
            column.name for column in columns if column.isPartition
        )
        return self[
            Table(
                name,
                {column.name: column.dataType for column in columns},
                partition_by=partition_columns,
            )
        ]

    def create(self, tables: Iterable[Table]) -> None:
        """Create any of the given tables that do not exist.

        Without a metastore, table metadata is lost when the session ends, but the data files remain. Such tables are
        re-registered over their existing files so that a job can resume in a new session.
        """
        is_in_memory_catalog = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        for table in tables:
            if not self.spark.catalog.tableExists(self[table].full_name):
                self[table].create(
                    self._files_left_by(table) if is_in_memory_catalog else None
                )

    def reset(self, tables: Iterable[Table]) -> None:
        """Drop the given tables if they exist and recreate them empty. Other tables are unaffected.

        If data files remain after the drop, such as those from an earlier session, the table is registered over them
        and then truncated.
        """
        for table in tables:
            stored_table = self[table]
            stored_table.drop()
            existing_location = self._files_left_by(table)
            stored_table.create(existing_location)
            if existing_location:
                stored_table.empty()

    @cached_property
    def _home(self) -> str:
        return self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri

    def folder_of(self, table: Table) -> str:
        """Return the table's default location in this database."""
        return f"{self._home}/{table.name}"

    def _files_left_by(self, table: Table) -> str | None:
        table_path = self.folder_of(table)
        return table_path if filesystem.exists(self.spark, f"{table_path}/*") else None
