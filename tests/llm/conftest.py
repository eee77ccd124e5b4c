"""Shared corpus and Spark configuration fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from playmart.llm import postings
from playmart.operators.joins import BROADCAST_SETTING
from tests.llm.corpora import Texts, generate_corpus_with_duplicates


@pytest.fixture(scope="session")
def tangled() -> Texts:
    return generate_corpus_with_duplicates(seed=1)


@pytest.fixture(scope="session")
def sample_texts(sample_data) -> Texts:
    table = pq.read_table(f"{sample_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def several_hops(monkeypatch):
    """Force multi-hop routing of postings, as when the shard count far exceeds the maximum fan-out."""
    monkeypatch.setattr(postings, "SHARD_POSTINGS", 500)
    monkeypatch.setattr(postings, "MAX_FAN_OUT", 4)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts to get the query plans used for a very large corpus."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
