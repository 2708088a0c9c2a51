"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from forecourt import limits
from forecourt.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Allow one retry per task to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose days or months computed in local time.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("tests", settings)


@pytest.fixture(scope="session")
def large_scale_spark(spark) -> SparkSession:
    """Return a session with limits low enough to trigger large-table query plans on small inputs."""
    session = spark.newSession()
    settings = {
        limits.BROADCAST_BYTES.key: 0,
        limits.REWRITE_BYTES.key: 0,
        limits.MAX_ROWS_PER_TASK.key: 25,
        limits.WHOLE_FILE_BYTES.key: 1500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_spark(request) -> SparkSession:
    """Run a test with both the default and the large-scale session."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return a data directory with enough listings to train models and exceed a sketch's capacity."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_folder(tmp_path_factory.mktemp("empty"), {})


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
