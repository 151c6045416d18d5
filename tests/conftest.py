"""Shared fixtures for the Spark session and input datasets."""

import os

import pytest

from tenura.session import build_session
from tests.samples import make_edge_case_tables, make_worked_example
from tests.support import write_source


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Increase the JVM code cache, since thousands of small jobs generate a lot of code.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def odd():
    if not os.path.isdir(sample_data_path("odd")):
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return sample_data_path("odd")


@pytest.fixture(scope="session")
def small():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large():
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("example"), **make_worked_example())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")
