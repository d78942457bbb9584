"""Temporary views for querying incident records with Spark SQL."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, year

from blotter.functions.temporal import parse_date, parse_hour
from blotter.functions.text import to_number
from blotter.operators.typed import has_date_columns
from blotter.schema import TEXT_COLUMNS

DEFAULT_VIEW = "incident_records"


def register_view(records: DataFrame, name: str = DEFAULT_VIEW) -> None:
    """Create or replace the temporary views ``name`` and ``typed_<name>``.

    ``name`` has only the twelve text columns, because a ``year`` or ``hour`` column would shadow
    an alias of the same name in a user's ``GROUP BY``. ``typed_<name>`` adds ``incidentdate``,
    ``year``, ``month``, ``hour``, ``lon`` and ``lat``. These are computed only when referenced
    and are null for invalid input, so malformed values never fail a query.
    """
    records.select(*TEXT_COLUMNS).createOrReplaceTempView(name)
    incident_date = parse_date("date_text")
    date_columns = {
        "incidentdate": incident_date,
        "year": year(incident_date),
        "month": month(incident_date),
    }
    dated_df = (
        records if has_date_columns(records) else records.withColumns(date_columns)
    )
    typed_columns = {
        "hour": parse_hour("time_text"),
        "lon": to_number("x"),
        "lat": to_number("y"),
    }
    view = dated_df.select(*TEXT_COLUMNS, *date_columns).withColumns(typed_columns)
    view.createOrReplaceTempView(f"typed_{name}")


def run_sql(
    records: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    view: str = DEFAULT_VIEW,
) -> DataFrame:
    """Run a Spark SQL statement with ``records`` registered as ``view`` and ``typed_<view>``.

    Named parameter markers (``:name``) are bound to the values in ``parameters``, which are never
    interpolated into the SQL text.
    """
    register_view(records, view)
    return records.sparkSession.sql(statement, args=dict(parameters or {}))
