"""Test approximate aggregations against exact results."""

import pytest

from playmart.analytics import queries
from playmart.registry import sql_definition
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_listener_counts_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_rows(
        run_sql(sql_definition("exact_artist_listeners"), data_dir)
    )
    estimated = collect_sorted_rows(queries.approx_artist_listeners(spark, data_dir))
    assert estimated == [
        (artist, period, pytest.approx(count, rel=0.05, abs=2))
        for artist, period, count in exact
    ]


def test_approx_percentiles_are_observed_lengths_within_rank_tolerance(spark, data_dir):
    sessions_by_month = dict(
        list(
            run_sql(sql_definition("session_lengths"), data_dir)
            .to_pandas()
            .groupby("month_start")
        )
    )
    estimated = collect_sorted_rows(queries.approx_session_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (month, percentile)
        for month in sessions_by_month
        for percentile in (25, 50, 75, 90, 99)
    ]
    for month, percentile, session_count, length in estimated:
        lengths = sessions_by_month[month].length_ms
        assert session_count == len(lengths) and (lengths == length).any()
        assert (
            (lengths < length).mean() - 0.005
            <= percentile / 100
            <= (lengths <= length).mean() + 0.005
        )
