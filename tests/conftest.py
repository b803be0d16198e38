import os

import pytest

from blocklag.runtime import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.build import write_tables
from tests.support.edge_week import EDGE_CASE_WEEK


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in an unusual time zone, to catch results that depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "set TEST_DATA_DIR to the folder that holds the samples"
    )


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def edge_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), EDGE_CASE_WEEK)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over realistic sample tables and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "tables")
