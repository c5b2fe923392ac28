import os
import tempfile

import pytest

from lakeload.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", extra={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeload-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    candidate = os.path.join(data_root, "odd")
    return candidate if os.path.isdir(candidate) else path


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
