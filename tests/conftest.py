from __future__ import annotations

import os

import pytest

from tests.awkward import write_edge_case_dataset
from trailhouse.operators.joins import BROADCAST_LIMIT
from trailhouse.session import build_session, session_settings
from trailhouse.sources.warehouse import Warehouse

# A single JVM compiles thousands of small query plans during a test run.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time and a half-hour offset to expose any session time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the generated datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with ties, nulls, duplicates and boundary values, and return its path."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join uses the same strategy as on large data."""
    with session_settings(
        spark, {BROADCAST_LIMIT: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
