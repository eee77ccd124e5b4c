"""Tests that named queries match their SQL definitions on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from playmart.concurrency import run_concurrently
from playmart.registry import named_queries, sql_definition
from tests.support import assert_matches_sql

QUERIES = named_queries()

# Query name -> (column that cannot be expressed in SQL, SQL definition for the remaining columns).
PARTIAL_SQL_DEFINITIONS = {
    "lake_job": ("songplays_id", "lake_songplays"),
    "warehouse_to_lake_job": ("songplays_id", "migrated_songplays"),
    "warehouse_job": ("songplay_id", "warehouse_songplays"),
    "fact_identity_append": ("songplay_id", "songplays_of_two_loads"),
    "churn_prediction": ("score", "churn_outcomes"),
    "upgrade_propensity": ("score", "upgrade_outcomes"),
    "listener_segments": ("segment", "day_part_shares"),
    "song_year_estimate": ("estimated_year", "songs_to_date"),
}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if sql_definition(name) or name in PARTIAL_SQL_DEFINITIONS
    ],
)
def test_query_matches_sql_definition(
    spark, sample_data, awkward_data, empty_data, name
):
    *excluded_columns, definition = PARTIAL_SQL_DEFINITIONS.get(name, [name])

    def compare(data_dir: str) -> None:
        # Use a separate session to isolate temp views between concurrent runs.
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir).drop(*excluded_columns),
            definition,
            data_dir,
        )

    run_concurrently(
        spark,
        [
            partial(compare, data_dir)
            for data_dir in (sample_data, awkward_data, empty_data)
        ],
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
