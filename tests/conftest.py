import os
import tempfile

import pytest

from pingroute.session import local_session


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="pingroute-tests")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
