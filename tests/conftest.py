from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tillhouse.session import build_session
from tillhouse.sources import Sources
from tillhouse.storage import Store

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    logging.getLogger("SQLQueryContextLogger").disabled = True
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny queries, so the JVM's optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def source_dir(tmp_path_factory):
    """Return a factory that writes lists of rows as source tables in a new directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def sources_of(spark, source_dir):
    return lambda **tables: Sources(spark, source_dir(**tables))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them on teardown."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
