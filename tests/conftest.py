import os
import tempfile

import pytest

from commitscope.session import build_session


def data_root(sf: str) -> str:
    """Folder of the stored tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="commitscope-test-ckpt-")
    s = build_session("local[4]", "commitscope-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
