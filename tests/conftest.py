import os
import tempfile

import pytest

from climatlas.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="climatlas-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="climatlas-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)
