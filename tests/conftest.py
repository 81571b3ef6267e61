import os
from pathlib import Path

import pytest
from playweave.session import build_session
from tests.awkward_data import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # On small tables the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Path to the generated tables at scale factor 0.01, enough to learn user preferences."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """Path to the generated tables at scale factor 0.1."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path):
    """Return a factory that writes row lists to a data directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
