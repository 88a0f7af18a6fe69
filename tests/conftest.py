import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tidegauge.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tidegauge-tests",
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles use multiple partitions, as they would on a large table."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, spark):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    """Parametrize over the sample tables and the edge-case tables, the latter with partition coalescing disabled."""
    if request.param == "odd_tables":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)
