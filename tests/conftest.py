"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables at their three sizes."""

import os

import pytest

from quotesieve.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(
    scope="session",
    params=["odd_dir", pytest.param("sample_dir", marks=pytest.mark.slow)],
)
def data_dir(request):
    """Parametrize over both input directories: the small generated edge-case tables and the sample tables."""
    return request.getfixturevalue(request.param)
