"""Validate records and split them into accepted and quarantined sets before analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import is_clock_time, weekday_name
from blotter.functions.text import is_blank
from blotter.operators.typed import with_day, with_listed_flag, with_coordinates
from blotter.sources.versioned import VersionedTable

VALID_STATUS = "ok"


def with_rejection_reasons(
    records: DataFrame,
    districts: DataFrame,
    city: City = CITY,
    placed: Column | None = None,
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed checks, or ``ok`` if all pass.

    A missing value fails its check. The weekday is only checked when the date is valid.

    Args:
        placed: Precomputed flag for whether ``x`` and ``y`` are within the city bounds. If given,
            the coordinates are not parsed.
    """
    typed = with_day(records)
    if placed is None:
        typed = with_coordinates(typed)
        placed = city.bounds.holds("lon", "lat")
    checks = {
        "bad_category": ~is_blank("category"),
        "bad_date": isnotnull("day"),
        "bad_district": col("listed"),
        "bad_position": placed,
        "bad_time": is_clock_time("time_text"),
        "bad_weekday": isnull("day") | (col("dayofweek") == weekday_name("day")),
    }
    failures = (
        when(is_valid, None).otherwise(reason) for reason, is_valid in checks.items()
    )
    return (
        with_listed_flag(typed, districts)
        .select(*records.columns, concat_ws(",", *failures).alias("reasons"))
        .replace("", VALID_STATUS, "reasons")
    )


class ValidatedRecords:
    """An accepted table and a quarantine table in one directory.

    Both are written in a single pass and commit, so every record is in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def validate(
        self, records: DataFrame, districts: DataFrame, city: City = CITY
    ) -> None:
        """Validate ``records`` and overwrite both tables with the result."""
        status = when(col("reasons") == VALID_STATUS, "accepted").otherwise(
            "quarantined"
        )
        validated = with_rejection_reasons(records, districts, city).withColumn(
            "verdict", status
        )
        self._table.replace(validated, partition_by=["verdict"])

    def accepted(self) -> DataFrame:
        """Return the records that passed validation."""
        return (
            self._table.read().filter("verdict = 'accepted'").drop("verdict", "reasons")
        )

    def quarantined(self) -> DataFrame:
        """Return the records that failed validation, unchanged, with their ``reasons``."""
        return self._table.read().filter("verdict = 'quarantined'").drop("verdict")

    def summary(self) -> DataFrame:
        """Return the record count for each combination of rejection reasons."""
        return self._table.read().groupBy("reasons").count()
