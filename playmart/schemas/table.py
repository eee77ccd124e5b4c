"""Table definition: columns, constraints and physical layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

DAY_COLUMNS = ("start_date", "start_month")


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and file layout.

    Attributes:
        columns: Column names and Spark SQL types, in order.
        required: NOT NULL columns. Parquet doesn't enforce them, so the sinks do.
        max_bytes: Maximum UTF-8 byte lengths of string columns, also enforced by the sinks.
        unique_id: Surrogate key column, populated on load with unique but not consecutive IDs.
        partition_by: Partition columns, which determine the directory structure.
        many_folders: Whether the table has so many small partitions that directory creation dominates write time.
        cluster_by: Clustering columns; rows with equal values are written to the same files.
        range_by: Range-partitioning column; each file covers its own sorted range of values.
        sort_by: Sort order of the rows within each file.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    unique_id: str | None = None
    partition_by: tuple[str, ...] = ()
    many_folders: bool = False
    cluster_by: tuple[str, ...] = ()
    range_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """The column names, in order."""
        return list(self.columns)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> "Table":
        """Return a copy with ``columns`` appended."""
        return replace(self, columns={**self.columns, **columns})

    def partitioned(self, **columns: str) -> "Table":
        """Return a copy with ``columns`` appended and used as the leading partition columns."""
        return replace(
            self.with_columns(**columns), partition_by=(*columns, *self.partition_by)
        )

    def by_day(self) -> "Table":
        """Return a copy with ``DAY_COLUMNS`` added, partitioned by month and sorted by ``start_time`` within files.

        Filtering on ``start_month`` prunes partitions, and filtering on ``start_date`` skips files and pages. Spark
        cannot push down filters on the ``timestamp_ntz`` column itself.
        """
        return replace(
            self.with_columns(start_date="date").partitioned(start_month="date"),
            sort_by=("start_time",),
        )

    def within(self, partition_spec: Mapping[str, object]) -> "Table":
        """Return the definition of a single partition, which omits the columns in ``partition_spec``."""
        return replace(
            self,
            columns={
                name: dtype
                for name, dtype in self.columns.items()
                if name not in partition_spec
            },
            partition_by=tuple(
                name for name in self.partition_by if name not in partition_spec
            ),
        )

    def rejects(self) -> "Table":
        """Return the definition of the quarantine table for this table's rejected records."""
        return Table(
            f"{self.name}_rejects",
            {"file_path": "string", "record": "string", "reason": "string"},
        )
