"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest

from tabinsight.operators import lookup
from tabinsight.session import build_session
from tabinsight.sources.sinks import OutputFolder
from tests.support import tables

pytest.register_assert_rewrite("tests.support.compare", "tests.support.model_results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tabinsight tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple shuffle partitions."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


@pytest.fixture
def tiny_blocks(spark):
    """Force small files into many input splits, several per task, with some starting inside quoted fields."""
    settings = {
        "spark.sql.files.maxPartitionBytes": 64,
        "spark.sql.files.maxPartitionNum": 8,
    }
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.fixture
def large_lookups(spark, monkeypatch):
    """Disable broadcast joins by treating every joined table as too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", -1)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.unset(setting)


@pytest.fixture(params=["small", "large"])
def any_lookups(request):
    """Run a test with and without broadcast joins."""
    if request.param == "large":
        request.getfixturevalue("large_lookups")


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})
