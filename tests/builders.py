"""Test data builders. All values are synthetic."""

import re
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geo import CITY
from blotter.schema import TABLE_SCHEMAS, TEXT_COLUMNS, WEEKDAYS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<x: double, y: double>>": pa.list_(
        pa.struct(dict.fromkeys("xy", pa.float64()))
    ),
}

_VALID_RECORD = {
    "incidntnum": "00160000001",
    "category": "BURGLARY",
    "descript": "SHED ENTERED",
    "dayofweek": "Friday",
    "date_text": "03/04/2016",
    "time_text": "07:05",
    "pddistrict": "MISSION",
    "resolution": "NONE",
    "address": "100 Block of TEST ST",
    "x": "-122.44",
    "y": "37.76",
    "location_text": "(37.76, -122.44)",
    "record_id": 1,
}


def make_record(**values) -> dict:
    """Build a valid incident record with optional field overrides."""
    return {**_VALID_RECORD, **values}


def position_fields(east: float, north: float) -> dict:
    """Return the ``x`` and ``y`` fields for an offset in metres from the city centre."""
    return {
        "x": repr(-122.44 + east / CITY.metres_per_x),
        "y": repr(37.76 + north / CITY.metres_per_y),
    }


def date_fields(day: date) -> dict:
    """Return the ``date_text`` and ``dayofweek`` fields for a date."""
    return {"date_text": f"{day:%m/%d/%Y}", "dayofweek": WEEKDAYS[day.weekday()]}


def make_message(
    message_id: int, sent_at: str, change_kind: str, record_id: int, **values
) -> dict:
    """Build a change feed message. Deletes have null payload fields."""
    payload = (
        dict.fromkeys(TEXT_COLUMNS)
        if change_kind == "delete"
        else make_record(**values)
    )
    return {
        **payload,
        "message_id": message_id,
        "sent_at": datetime.fromisoformat(sent_at),
        "change_kind": change_kind,
        "record_id": record_id,
    }


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = re.findall(r"(\w+) (array<.*>|\w+)", TABLE_SCHEMAS[table_name])
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "incidents"
) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write the rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)
