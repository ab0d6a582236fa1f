import os

import pytest

from shroud.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", shuffle_partitions=8, app="shroud-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
