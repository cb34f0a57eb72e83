"""Shared fixtures for the Spark session and the test tables."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.helpers import create_in_memory_database
from tests.odd_tables import generate_edge_case_rows, write_tables
from weirwatch.operators import series
from weirwatch.session import build_session
from weirwatch.sources.folders import Folder
from weirwatch.sources.tables import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-XX:+UseParallelGC -Xmn400m -Dderby.stream.error.file={base_dir}/derby.log"
    )
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": java_options,
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Small Arrow batches force the scans to carry state across batch boundaries.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def sliced_early(monkeypatch):
    """Lower the row threshold so that all but the smallest inputs are split into slices."""
    monkeypatch.setattr(series, "UNCUT_ROWS", 40)


@pytest.fixture
def work(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def database(spark):
    return create_in_memory_database(spark)


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_rows()


@pytest.fixture(scope="session")
def odd_tables(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sql():
    """Return a function that runs a DuckDB query against the Parquet tables in a directory."""

    def run_query(query, data_dir):
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            return connection.sql(query).to_arrow_table()

    return run_query
