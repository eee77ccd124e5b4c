"""Load a stored table from a caller-supplied SQL query."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.sinks import LoadMode, StoredTable
from playmart.sinks.stored import rename_by_position
from playmart.sources.tables import run_sql
from playmart.workspace import materialize


def load_from_sql(
    target: StoredTable,
    query: str,
    columns: Sequence[str] | None = None,
    mode: LoadMode = LoadMode.RELOAD,
    sources: Mapping[str, DataFrame] | None = None,
    null_if_unfit: bool = False,
) -> None:
    """Insert a query's results by position into the target's ``columns`` (default: all), leaving the others null.

    The query may reference catalog tables or ``sources``. Values are cast to the target column types; an invalid cast
    fails the load, or yields null if ``null_if_unfit`` is set. The default mode truncates the target first.

    Raises:
        ValueError: Before any write, if a column is unknown or duplicated, or the column list doesn't match the query.
    """
    columns = target.table.names if columns is None else list(columns)
    df = rename_by_position(
        run_sql(target.spark, query, sources or {}), target.table, columns
    )
    if null_if_unfit:
        df = df.select(
            *(col(name).try_cast(target.table.columns[name]) for name in columns)
        )
    # Materialize a query that reads the target; otherwise a reload would truncate the target before it is read.
    reads_target = mode is LoadMode.RELOAD and not set(df.inputFiles()).isdisjoint(
        target.read().inputFiles()
    )
    target.load(materialize(df, "query") if reads_target else df, mode, columns)
