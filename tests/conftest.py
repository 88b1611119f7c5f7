import os

import pytest

from churnkit.session import build_session

# The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="churnkit-tests")
    yield session


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"
