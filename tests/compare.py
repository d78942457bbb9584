"""Helpers for comparing Spark results with DuckDB reference queries."""

import io
import re
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    # By default DuckDB spills to the working directory with no size limit.
    spill_dir = Path(tempfile.gettempdir(), f"duckdb-{uuid.uuid4().hex}")
    settings = {"temp_directory": str(spill_dir), "max_temp_directory_size": "2GB"}
    connection = duckdb.connect(config=settings)
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(query).fetchall()


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def rows(frame: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in frame.collect()]


def in_any_order(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows into a canonical order, comparing floats last and at reduced precision."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            f"{value:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, values), key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    normalize = list if ordered else in_any_order
    actual = normalize(actual)
    expected = normalize(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schema and rows match the query, as well as row order if it ends in ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        expected_schema = list(zip(relation.columns, map(str, relation.types)))
        expected = connection.execute(query).fetchall()
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
    ] == expected_schema

    # Compare wall-clock timestamps so that the result does not depend on the host time zone.
    timestamp_cols = [name for name, dtype in result_df.dtypes if dtype == "timestamp"]
    ntz_df = result_df.withColumns(
        {name: result_df[name].cast("timestamp_ntz") for name in timestamp_cols}
    )
    ordered = re.search(r"ORDER BY [^()]*$", query) is not None
    assert_same_rows(rows(ntz_df), expected, ordered)
