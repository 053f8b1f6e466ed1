import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import build_session
    scratch = tempfile.mkdtemp(prefix="riskloom-test-", dir="/tmp")
    s = build_session("local[4]", "riskloom-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()
