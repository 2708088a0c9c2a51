"""Spark session fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def session_with(spark):
    """Return a factory for sessions with custom limits, used to trigger large-table query plans on small inputs."""

    def create_session(*overrides: tuple) -> SparkSession:
        session = spark.newSession()
        for limit, value in overrides:
            session.conf.set(limit.key, value)
        return session

    return create_session
