"""Tests comparing corpus queries with their SQL definitions on sample data and on duplicate and edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.registry import sql_definition
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tangled_data(tangled, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tangled")
    ids = list(tangled)
    texts = list(tangled.values())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "html": texts}), data_dir / "pages.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_data", "tangled_data"])
@pytest.mark.parametrize(
    "name", ["line_dedup", "warc_round_trip", "near_duplicates", "substring_dedup"]
)
def test_query_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql_definition(name)))
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
