"""Shared pytest fixtures for the Spark session and sample data directories."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_rows, write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The tests run many tiny queries, so the JVM's optimizing compiler only adds overhead.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.default.parallelism", "8")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a session and a ViewFS URI for ``tmp_path`` that requires its Hadoop configuration."""
    session = spark.newSession()
    mount_table = uuid.uuid4().hex
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", tmp_path.as_uri()
    )
    return session, f"viewfs://{mount_table}/store"


@pytest.fixture
def beyond_arrow(mounted, monkeypatch):
    """Return the ViewFS mount with direct URI resolution disabled, so only Hadoop can read it."""
    monkeypatch.setattr("keyslice.sources.parquet.direct_uri", lambda _, path: path)
    return mounted


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop_folders(spark, sample_folder, tmp_path_factory):
    """Return the directories of the sample, edge-case and empty variants of the shop tables."""
    return {
        "sample": sample_folder,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def shop_folder(request, shop_folders):
    return shop_folders[request.param]
