import os
import tempfile

import pytest

from auditlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="auditlens-test-")
    session = build_session(master="local[8]", shuffle_partitions=8, checkpoint_dir=checkpoint,
                            extra={"spark.driver.memory": "8g"})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
