import os
import tempfile

import pytest

from marketframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, app="marketframe-tests")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mf-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def folder(tmp_path):
    """A folder for the landed tables a test builds."""
    return str(tmp_path)
