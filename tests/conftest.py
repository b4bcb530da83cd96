import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from balancete.session import build_session
from tests import awkward_data
from tests.support import DataFolder

# Each Hypothesis example runs a Spark job, so use few examples and batch many cases into each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

SPARK_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session with auto-broadcast joins and partition coalescing disabled, so small inputs run like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A data directory with realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("awkward"))
    awkward_data.populate_tables(folder)
    return folder.path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def tables(tmp_path):
    """An empty data directory for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    """A temporary directory for job output."""
    return str(tmp_path / "out")
