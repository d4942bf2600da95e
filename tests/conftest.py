"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from buyodds.session import build_session
from buyodds.sources.outputs import OutputFolder
from tests.awkward_tables import write_edge_case_tables
from tests.planted_tables import write_synthetic_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tiny_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_data, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def planted_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    write_synthetic_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))
