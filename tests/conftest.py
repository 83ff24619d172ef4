"""Shared fixtures for the Spark session and input datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.example import ISSUES, NOTES
from tests.hostile import generate_adversarial_tables
from tests.support import settings, table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone is neither UTC nor the teams' own, since results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Force the query plans used on large data: no automatic broadcast joins, and multiple shuffle partitions."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory):
    """Write small tables consisting mostly of edge cases and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def example(spark):
    """Return the issues and notes DataFrames for the hand-computed example."""
    return table(spark, "issues", ISSUES), table(spark, "notes", NOTES)
