import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.registry import QUERIES
from shoptrail.session import build_session
from tests.builders import TABLE_SCHEMAS, make_edge_case_tables, write_data_dir

# Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session far from UTC, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data folder containing only edge-case rows."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=2, size=600)
    )


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory) -> str:
    """Create a data folder combining the smallest sample dataset with edge-case rows."""
    edge_cases = make_edge_case_tables(seed=1)
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        + edge_cases.get(name, [])
        for name in TABLE_SCHEMAS
    }
    return write_data_dir(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a named query on the given events and any other tables."""

    def run_query(name: str, events: list[dict], **tables: list[dict]):
        return QUERIES[name](
            spark, write_data_dir(tmp_path / "data", web_events=events, **tables)
        )

    return run_query
