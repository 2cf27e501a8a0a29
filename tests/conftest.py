"""Shared Spark session and test data fixtures."""

import os

import pytest

from radiotrace.session import build_session, settings
from tests.awkward_study import write_edge_case_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, for which Spark's defaults are oversized.
            "spark.driver.extraJavaOptions": "-Xmn600m -Djdk.lang.Process.launchMechanism=vfork",
            "spark.buffer.pageSize": "1m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def season_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["season_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate the table sizes of a large study."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
