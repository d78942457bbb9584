"""Typed columns derived from the raw text of incident records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, month, struct

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import parse_date, parse_hour, parse_time
from blotter.functions.text import ColumnOrName, to_number
from blotter.operators.joins import broadcast_if_small


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, like ``withColumns``, but evaluate each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which doubles the
    cost of a scan when the expression parses text. It does not inline through a generator, so the
    values are emitted by a single-row generator. Filters on other columns are still pushed down.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.drop(*columns).select("*", inline(array(values)))


def with_date_columns(records: DataFrame) -> DataFrame:
    """Add ``incidentdate``, ``month`` and ``year``, all null where the date is invalid."""
    return with_columns_once(records, incidentdate=parse_date("date_text")).withColumns(
        {"month": month("incidentdate"), "year": F.year("incidentdate")}
    )


def with_time_columns(records: DataFrame) -> DataFrame:
    """Add ``incidenttime`` and ``hour``, both null where the time is invalid."""
    return records.withColumns(
        {"incidenttime": parse_time("time_text"), "hour": parse_hour("time_text")}
    )


def with_coordinates(records: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat``, parsed from ``x`` and ``y``, null where parsing fails."""
    return with_columns_once(records, lon=to_number("x"), lat=to_number("y"))


def with_day(records: DataFrame) -> DataFrame:
    """Add the date as ``day``, null where invalid. Reuses the parsed date if there is one."""
    if has_date_columns(records):
        return records.withColumn("day", col("incidentdate"))
    return with_columns_once(records, day=parse_date("date_text"))


def with_listed_flag(records: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``listed``: whether the district has an exact match in ``districts`` (must be unique)."""
    district_names = broadcast_if_small(
        districts.selectExpr("pddistrict AS _name"), store=False
    )
    joined = records.join(district_names, expr("pddistrict = _name"), "left")
    return joined.withColumn("listed", isnotnull("_name")).drop("_name")


def filter_by_year_range(
    records: DataFrame, first_year: int = 1, last_year: int = 9999
) -> DataFrame:
    """Keep records with a valid date in the inclusive year range, and add ``day``.

    On tables partitioned by month, the partitions for other years are pruned.
    """
    year = col("year") if has_date_columns(records) else F.year("day")
    return with_day(records).filter(year.between(first_year, last_year))


def count_by_day(
    records: DataFrame,
    keys: Sequence[ColumnOrName],
    first_year: int = 1,
    last_year: int = 9999,
) -> DataFrame:
    """Count records per key and valid ``day`` in the given year range.

    Each date has only one valid string form, so raw records are aggregated by date string first
    and parsed afterwards. This is faster as long as the keys have at most a few dozen values.
    """
    if has_date_columns(records):
        return (
            filter_by_year_range(records, first_year, last_year)
            .groupBy(*keys, "day")
            .count()
        )
    counts = records.groupBy(*keys, "date_text").count()
    return filter_by_year_range(counts, first_year, last_year).drop("date_text")


def filter_valid_time(records: DataFrame) -> DataFrame:
    """Keep records with a valid time, and add ``hour``."""
    return with_columns_once(records, hour=parse_hour("time_text")).filter(
        "hour IS NOT NULL"
    )


def filter_within_city(records: DataFrame, city: City = CITY) -> DataFrame:
    """Keep records with coordinates inside the city bounds, and add ``lon`` and ``lat``."""
    return with_coordinates(records).filter(city.bounds.holds("lon", "lat"))


def has_date_columns(records: DataFrame) -> bool:
    """Return whether the schema has the parsed date columns, as month-partitioned tables do."""
    return {("incidentdate", "date"), ("month", "int"), ("year", "int")} <= set(
        records.dtypes
    )
