"""Convert epoch milliseconds to UTC timestamps and calendar parts.

Timestamps are ``timestamp_ntz`` and are computed using arithmetic only. ``from_unixtime``, ``date_trunc`` and
``date_format`` are avoided because they depend on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def date_to_epoch_millis(day: date) -> int:
    """Return the epoch milliseconds at the start of a UTC day."""
    return (day - date(1970, 1, 1)).days * DAY


# Inclusive bounds, in epoch milliseconds, of the supported date range (years 1 to 9999).
EARLIEST = date_to_epoch_millis(date.min)
LATEST = date_to_epoch_millis(date.max) + DAY - 1


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date`` inclusive. Raise ValueError if the range is reversed."""
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}."
        )
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _null_if_out_of_range(millis: Column | str) -> Column:
    """Null out values outside the years 1 to 9999 so that one bad value cannot fail a job. Loads quarantine them."""
    millis = _to_column(millis)
    return when(millis.between(EARLIEST, LATEST), millis)


def slot(millis: Column | str, bucket_millis: int) -> Column:
    """Return the index, counted from the epoch, of the ``bucket_millis``-wide time bucket containing ``millis``."""
    return floor(_to_column(millis) / bucket_millis)


def utc_time(millis: Column | str) -> Column:
    """Return the UTC timestamp with millisecond precision."""
    return timestamp_add(
        "MILLISECOND", _null_if_out_of_range(millis), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_second(millis: Column | str) -> Column:
    """Return the UTC timestamp truncated to the second."""
    return timestamp_add(
        "SECOND",
        slot(_null_if_out_of_range(millis), SECOND),
        expr("TIMESTAMP_NTZ '1970-01-01'"),
    )


def utc_date(millis: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(slot(_null_if_out_of_range(millis), DAY).cast("int"))


def hour_of_day(millis: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return pmod(slot(millis, HOUR), lit(24)).cast("int")


def week_start(millis: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return trunc(utc_date(millis), "week")


def month_start(millis: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(millis), "month")


def calendar_parts(timestamp: Column | str, sunday: int = 0) -> dict[str, Column]:
    """Return the hour, day of month, ISO week, month, calendar year and weekday (numbered from ``sunday``)."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": dayofweek(timestamp) + (sunday - 1),
    }
