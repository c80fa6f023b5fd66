import os
from pathlib import Path

import pytest

from rezone.session import get_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


def get_generated_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]", {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the generated dataset with 8 current zones."""
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the directory of the generated dataset with 80 current zones."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
