import os

import pytest

from reelspark.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app="reelspark-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dirs() -> list[str]:
    """The smallest scale and the small copy with nulls, repeats and repeated keys."""
    root = data_root()
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]
