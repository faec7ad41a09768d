"""Shared fixtures for the Spark session, input tables and size limits."""

import os

import pytest

from outskirts import limits
from outskirts.session import build_session

# Low enough that a few hundred rows exercise the code paths for very large tables.
TIGHT_LIMITS = {
    limits.BROADCAST_ROWS: 3,
    limits.HOT_KEY_ROWS: 20,
    limits.TASK_ROWS: 40,
    limits.BOX_LOCATIONS: 40,
    limits.TREE_LOCATIONS: 40,
    limits.PAGE_CENTERS: 4,
}

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.stage.maxConsecutiveAttempts": "50",
    # Tests run many tiny jobs, for which the JVM's optimizing compiler never pays off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    for limit, value in TIGHT_LIMITS.items():
        configure(limit.key, value)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    """Run a test with both the small-table and the large-table execution strategies."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
