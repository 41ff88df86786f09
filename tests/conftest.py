"""Shared fixtures for the Spark session and data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rollbook.session import session_builder
from tests.odd_registry import write_edge_case_registry
from tests.support import sample_tables_dir, write_registry

# The tests run thousands of tiny Spark jobs, so per-job overhead dominates the runtime.
TEST_SPARK_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session. Its time zone has a midnight DST gap in March; results must not change."""
    session = (
        session_builder("rollbook tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Havana")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=TEST_SPARK_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_registry(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
