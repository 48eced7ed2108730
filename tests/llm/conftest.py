import pytest


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
