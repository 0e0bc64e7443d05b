import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from civiclean.session import build_session

    scratch = tempfile.mkdtemp(prefix="civiclean-tests-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_tables(tmp_path):
    """A folder for tables a test builds from its own rows."""
    return str(tmp_path)
