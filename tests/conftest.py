"""Shared test fixtures, including the Spark session."""

import pytest

from playtally.session import build_session
from tests.odd_exports import write_edge_case_exports

pytest.register_assert_rewrite("tests.cross_check")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Return a folder of small exports containing edge-case rows."""
    return write_edge_case_exports(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_option(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcast(configure):
    """Disable automatic broadcast joins to simulate dimension tables that are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
