import os
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import write_tables
from weeklymart.operators import joins
from weeklymart.session import build_session
from weeklymart.sources.store import TableStore

# The tests run thousands of tiny jobs, so fast JIT compilation matters more than peak throughput.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "weeklymart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # DST starts at midnight in this zone. Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark):
    """Yield a session that exercises large-table code paths on small inputs.

    Automatic broadcast joins and partition coalescing are disabled, and the hot-key threshold is three rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with patch.multiple(joins, HOT_KEY_ROWS=3, HOT_KEY_SIGHTINGS=3):
        yield session


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
