"""Shared fixtures: one local SparkSession and the test-data folders."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from risk_tables import table_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("riskgate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(shared))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def smoke_root() -> str:
    return table_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return table_root("odd")
