import os
import tempfile

import pytest

from siteselect.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="siteselect-tests", shuffle_partitions=4,
                      **{"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="siteselect-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="siteselect-test-")
