"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from blotter.plans.catalog import JOBS
from blotter.schema import TABLE_SCHEMAS
from blotter.session import create_local_session
from blotter.sources.tables import read_incidents
from tests.builders import write_rows
from tests.odd_tables import build_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose time zone bugs."""
    session = create_local_session(
        4, settings={"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the 35,000-record sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with nulls, duplicates, ties and malformed text."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in build_edge_case_tables().items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory in which every table is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_records(spark: SparkSession, odd_dir: str) -> DataFrame:
    return read_incidents(spark, odd_dir)


@pytest.fixture
def run_job(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a function that runs a catalog job on the given incidents and any other tables."""

    def run(name: str, incidents: list[dict], **tables: list[dict]) -> DataFrame:
        input_dir = tmp_path_factory.mktemp(name)
        for table, rows in {"incidents": incidents, **tables}.items():
            write_rows(input_dir / f"{table}.parquet", table, rows)
        return JOBS[name](spark, str(input_dir))

    return run
