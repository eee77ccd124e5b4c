"""Data quality checks, each defined by a query, an optional transform and an expected result."""

import logging
import operator
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from playmart.concurrency import run_concurrently
from playmart.sources.tables import run_sql

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
ERROR = "error"

# The exact set of values expected in each of these columns of the users dimension.
USER_VALUES = {"gender": ("M", "F"), "level": ("free", "paid")}


class CheckFailed(ValueError):
    """Raised when a check fails in strict mode."""


class LazyRows(Sequence):
    """A lazy, list-like view of a check's query result, which may be of any size.

    ``len`` counts in Spark, and indexing and comparison fetch only the rows they need. Transforms can also use the
    underlying DataFrame, ``query``. Only iteration pulls all rows to the driver, one partition at a time.
    """

    _SHOWN = 20

    def __init__(self, query: DataFrame):
        self.query = query
        self._first = query.take(self._SHOWN + 1)
        self._is_all = len(self._first) <= self._SHOWN

    def __len__(self) -> int:
        return len(self._first) if self._is_all else self.query.count()

    def __bool__(self) -> bool:
        return bool(self._first)

    def __getitem__(self, index: int) -> Row:
        index = index if index >= 0 else len(self) + index
        return self._take(index + 1)[index]

    def __iter__(self) -> Iterator[Row]:
        return iter(self._first) if self._is_all else self.query.toLocalIterator()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Sequence) and self._take(len(other) + 1) == list(other)

    def __repr__(self) -> str:
        return (
            str(self._first)
            if self._is_all
            else f"{self._first[: self._SHOWN]} and more"
        )

    def _take(self, count: int) -> list[Row]:
        return (
            self._first[:count]
            if self._is_all or count <= len(self._first)
            else self.query.take(count)
        )


@dataclass(frozen=True)
class Check:
    """A single data quality check.

    Attributes:
        query: A DataFrame or SQL string returning any number of rows.
        transform: Converts the query's rows to the observed result. If omitted, the rows are the result.
        message: Failure message template with ``{observed}`` and ``{expected}`` placeholders.
        passes: Predicate that compares the observed and expected results.
    """

    name: str
    query: DataFrame | str
    expected: Any
    transform: Callable[[LazyRows], Any] | None = None
    message: str = "Data check failed! Expected {observed} to equal {expected}!"
    passes: Callable[[Any, Any], bool] = operator.eq


@dataclass(frozen=True)
class CheckResult:
    """The result of a check.

    ``message`` is set only on failure or error, and ``observed`` is None if the check did not run.
    ``measure`` is the first value returned by the query, before any transform, if it is an integer.
    """

    check: Check
    status: str
    observed: Any = None
    message: str | None = None
    measure: int | None = None


def format_result(value: Any) -> str:
    """Format a result for messages and reports, using SQL-style lowercase booleans."""
    return str(value).lower() if isinstance(value, bool) else str(value)


def single_value(rows: LazyRows) -> Any:
    """Extract the scalar from a one-row, one-column result. Used as a check transform."""
    return rows[0][0]


def at_least_percent(percent: int) -> Callable[[LazyRows], bool]:
    """Return a transform that tests whether a (numerator, denominator) row meets the ``percent`` threshold."""
    return lambda rows: 100 * rows[0][0] >= percent * rows[0][1]


def has_data(df: DataFrame, column: str) -> Check:
    """Build a check that counts the non-null values in ``column`` and expects at least one."""
    message = "Data check failed! Expected {observed} to exceed {expected}!"
    return Check(
        "has_data", df.agg(F.count(column)), 0, single_value, message, operator.gt
    )


def no_duplicates(df: DataFrame, key: str) -> Check:
    """Build a check that counts the duplicated non-null values of ``key`` and expects zero."""
    rows_per_key = df.groupBy(key).agg(F.count(key).alias("_rows"))
    return Check(
        "no_duplicates", rows_per_key.selectExpr("count_if(_rows > 1)"), 0, single_value
    )


def valid_values(df: DataFrame, column: str, allowed: Collection) -> Check:
    """Build a check that ``column`` contains exactly the allowed values.

    The observed result is the number of distinct unexpected values (including null) plus missing allowed values.
    """
    allowed = list(set(allowed))
    match_count = count_if(col(column).isin(allowed))
    mismatches = (
        df.select(column)
        .distinct()
        .agg(F.count("*") - match_count + len(allowed) - match_count)
    )
    return Check(f"valid_{column}", mismatches, 0, single_value)


def dimension_suite(
    dimensions: Mapping[str, tuple[DataFrame, str]],
) -> dict[str, list[Check]]:
    """Build the standard checks from a mapping of dimension name to (DataFrame, key).

    The ``users`` dimension also gets accepted-values checks.
    """
    suite = {
        name: [has_data(rows, key), no_duplicates(rows, key)]
        for name, (rows, key) in dimensions.items()
    }
    if "users" in dimensions:
        users, _ = dimensions["users"]
        suite["users"] += [
            valid_values(users, column, allowed)
            for column, allowed in USER_VALUES.items()
        ]
    return suite


def run_check(
    spark: SparkSession,
    check: Check,
    label: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> CheckResult:
    """Run one check and log its result, under ``label`` if given. SQL queries can reference ``tables`` by name.

    Exceptions from the query or transform are returned as an ERROR result so that other checks still report.
    """
    try:
        rows = LazyRows(
            run_sql(spark, check.query, tables or {})
            if isinstance(check.query, str)
            else check.query
        )
        observed = check.transform(rows) if check.transform else rows
        passed = check.passes(observed, check.expected)
    except Exception as error:
        log.warning("Check %s could not be run: %s", label or check.name, error)
        return CheckResult(check, ERROR, message=f"{type(error).__name__}: {error}")
    measure = rows[0][0] if rows and type(rows[0][0]) is int else None
    if passed:
        log.info("Check %s passed.", label or check.name)
        return CheckResult(check, PASSED, observed, measure=measure)
    message = check.message.format(
        observed=format_result(observed), expected=format_result(check.expected)
    )
    log.warning("Check %s failed: %s", label or check.name, message)
    return CheckResult(check, FAILED, observed, message, measure)


def run_checks(spark: SparkSession, checks: Sequence[Check]) -> list[CheckResult]:
    """Run independent checks concurrently; a failure doesn't stop the others."""
    return run_concurrently(
        spark, [partial(run_check, spark, check) for check in checks]
    )


def run_until_failure(
    spark: SparkSession,
    checks: Sequence[Check],
    subject: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> list[CheckResult]:
    """Run the checks for a table or job run in order, skipping the rest after the first failure or error."""
    results: list[CheckResult] = []
    for check in checks:
        if results and results[-1].status != PASSED:
            log.info("Check %s.%s skipped.", subject, check.name)
            results.append(CheckResult(check, SKIPPED))
        else:
            results.append(run_check(spark, check, f"{subject}.{check.name}", tables))
    return results


def run_suite(
    spark: SparkSession,
    suite: Mapping[str, Sequence[Check]],
    strict: bool = False,
    tables: Mapping[str, DataFrame] | None = None,
) -> dict[str, list[CheckResult]]:
    """Run each table's checks in order, skipping its remaining checks after a failure. Tables run concurrently.

    Raises:
        CheckFailed: In strict mode, if any check fails or errors. The message lists each one with its reason.
    """
    tasks = [
        partial(run_until_failure, spark, checks, table, tables)
        for table, checks in suite.items()
    ]
    results = dict(zip(suite, run_concurrently(spark, tasks), strict=True))
    failures = [
        f"{table}.{result.check.name}: {result.message}"
        for table, table_results in results.items()
        for result in table_results
        if result.status in (FAILED, ERROR)
    ]
    if strict and failures:
        raise CheckFailed("\n".join(failures))
    return results


def read_checks(spark: SparkSession, path: str) -> dict[str, list[Check]]:
    """Read checks from a JSON file and group them by table.

    The file format is ``[{"table": ..., "name": ..., "query": ..., "expected": ...}, ...]``. Each query returns a
    scalar, which is compared with ``expected`` as a string. The table defaults to songplays.
    """
    schema = "table string, name string, query string, expected string"
    definitions = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    suite: dict[str, list[Check]] = {}
    for table, name, query, expected in definitions.collect():
        check = Check(
            name, query, expected, lambda rows: format_result(single_value(rows))
        )
        suite.setdefault(table or "songplays", []).append(check)
    return suite
