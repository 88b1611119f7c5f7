import os

import pytest

from churnkit.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8, app="churnkit-tests")


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"
