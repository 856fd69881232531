import os
import tempfile

import pytest

from tessera.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        **{"spark.driver.memory": "6g", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    # Use the configured checkpoint folder; name a scratch one only when none is set.
    sc = session.sparkContext
    if sc.getCheckpointDir() is None and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
