"""Shared pytest fixtures."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import SparkSession

from clickspark import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # PySpark converts collected timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("clickspark tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 captures."""
    return os.environ["TEST_DATA_DIR"]
