"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def catalog(spark, tmp_path):
    """Yield the session catalog after dropping temp views and switching to a new, empty database."""
    for view in spark.sql("SHOW VIEWS").collect():
        spark.catalog.dropTempView(view.viewName)
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    spark.catalog.setCurrentDatabase(tmp_path.name)
    yield spark.catalog
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return tables.write_archives(
        tmp_path_factory.mktemp("odd"), tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, test_data) -> str:
    """Return a directory containing the sf0.001 tables with the edge-case rows appended."""
    base_tables = tables.read_archives(test_data / "sf0.001")
    mixed_tables = {
        name: base_tables[name] + rows for name, rows in tables.EDGE_CASE_TABLES.items()
    }
    return tables.write_archives(tmp_path_factory.mktemp("mixed"), mixed_tables)


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory) -> str:
    return tables.write_archives(
        tmp_path_factory.mktemp("skewed"), tables.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_archives(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables.EDGE_CASE_TABLES, [])
    )
