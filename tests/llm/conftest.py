import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus
from tillhouse.operators import joins
from tillhouse.storage import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(create_corpus(spark, EDGE_CASE_ROWS).coalesce(2))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_corpus(spark, [])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def without_broadcasts(monkeypatch, configure):
    """Disable broadcast joins so that every join uses the code path for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
