"""Shared Spark session and test data fixtures."""

from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_rows, write_tables

# The tests run thousands of tiny jobs, dominated by code compilation, memory page zeroing and file creation.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.driver.memory": "4g",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a non-UTC time zone and codegen fallback disabled, so compile errors fail tests."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.fallback", "false")
        .config(map=TEST_SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that sets Spark config values and unsets them on exit."""

    @contextmanager
    def override_conf(overrides: dict[str, object]):
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate large inputs by forcing many partitions and shuffle joins."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": 2_000,
        }
    ):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_rows(1_500, seed=1),
        make_edge_case_rows(400, seed=2),
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [], [])
