import os
import tempfile

import pytest

from cartwheel.session import local_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwheel-test-")
    session = local_session("cartwheel-tests", cores=8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
