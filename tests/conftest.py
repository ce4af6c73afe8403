"""Shared pytest fixtures for the Spark session and its configuration."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from aftercare.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("aftercare tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
