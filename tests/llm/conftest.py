"""Fixtures that exercise large-corpus code paths with small tables."""

import pytest

from tabinsight.operators import lookup


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", -1)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.unset(setting)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test with and without broadcast joins."""
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")
