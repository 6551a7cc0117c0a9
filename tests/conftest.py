import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerflow-tests", master="local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerflow-test-")
