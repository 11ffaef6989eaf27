import os
import tempfile

import pytest

from gaugeworks.session import build_session


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="gaugeworks-ckpt-")
    session = build_session("local[8]", "gaugeworks-tests", 8,
                            {"spark.checkpoint.dir": checkpoints,
                             "spark.sql.warehouse.dir": os.path.join(checkpoints, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")
