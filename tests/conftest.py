import os
from pathlib import Path

import pytest

from barlake.session import build_session
from barlake.sources.warehouse import Warehouse
from tests import workers
from tests.odd_market import write_edge_case_tables


def pytest_configure(config):
    config.pluginmanager.register(workers)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "3g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write small tables in which nearly every row is an edge case, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd_tables, data_root) -> str:
    """Parametrize a test over the edge-case and sample table directories."""
    return odd_tables if request.param == "odd" else str(data_root / "sf0.01")
