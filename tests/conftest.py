import os

import pytest

from tests.support import session_conf
from txnrisk.session import (
    MAX_BROADCAST_BYTES,
    MAX_REMAINDER_EDGES,
    MIN_HOT_KEY_ROWS,
    build_session,
)


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(data_dir):
    """Return the dataset with injected nulls and duplicates, falling back to the clean dataset if it is missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return path if os.path.isdir(path) else data_dir


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that a few dozen rows exercise the large-data code paths."""
    with session_conf(
        spark,
        {MIN_HOT_KEY_ROWS: "8", MAX_BROADCAST_BYTES: "0", MAX_REMAINDER_EDGES: "8"},
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test twice: once with the default thresholds and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
