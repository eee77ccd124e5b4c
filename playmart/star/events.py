"""Filter song plays and deduplicate events."""

from pyspark.sql import DataFrame

from playmart.operators.repeats import distinct_rows
from playmart.schemas import inputs

IS_PLAY = "page = 'NextSong'"


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return (
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        if columns
        else df
    )


def filter_plays(events_df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep song play events where all ``required_columns`` are non-null."""
    return filter_not_null(events_df.filter(IS_PLAY), *required_columns)


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events on all logged fields and return the requested ``columns``."""
    return distinct_rows(events_df.select(*inputs.EVENTS.names), columns)
