"""Shared fixtures for the corpus operator tests."""

import pytest

from churnlake.llm.tables import BROADCAST_ROWS_SETTING
from churnlake.operators.ordering import SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that disables broadcast joins and forces the large-group sort path."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    session.conf.set(SLICE_ROWS_SETTING, "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
