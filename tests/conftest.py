"""Shared Spark session and dataset fixtures."""

import pytest
from casework.session import build_session
from tests.made_up import get_dataset_dir, write_tables
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: the thousands of test jobs are too short to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("casework-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return the path to a sample dataset large enough for model training."""
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write the smallest sample tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), with_samples=True, **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(EDGE_CASE_ROWS, ())
    )
