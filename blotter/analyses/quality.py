"""Data quality profiling of the raw text columns and the effect of malformed values on counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, length, lit, when

from blotter.functions import temporal
from blotter.functions.text import is_blank
from blotter.operators.ranking import weighted_mode
from blotter.schema import TEXT_COLUMNS


def date_readings(records: DataFrame) -> DataFrame:
    """Return each distinct date string with its sliced, parsed and split values and record count."""
    return (
        records.groupBy("date_text")
        .count()
        .select(
            "date_text",
            temporal.slice_month("date_text").alias("slice_month"),
            temporal.slice_year("date_text").alias("slice_year"),
            temporal.tail_year("date_text").alias("tail_year"),
            temporal.parse_date("date_text").alias("parsed"),
            temporal.month_label("date_text").alias("month_label"),
            temporal.split_year("date_text").alias("split_year"),
            "count",
        )
    )


def time_readings(records: DataFrame) -> DataFrame:
    """Return each distinct time string with its sliced, parsed and split hour and record count."""
    return (
        records.groupBy("time_text")
        .count()
        .select(
            "time_text",
            temporal.slice_hour("time_text").alias("slice_hour"),
            temporal.parse_hour("time_text").alias("parsed_hour"),
            temporal.hour_label("time_text").alias("hour_label"),
            "count",
        )
    )


def reconcile_monthly_counts(
    records: DataFrame, first_year: int = 2015, last_year: int = 2018
) -> DataFrame:
    """Count each month by slicing, splitting and parsing the date, and flag whether they ``agree``."""
    # Each method produces an MM/yyyy label. Labels that are not a valid month match no calendar row.
    month_labels = (
        date_readings(records)
        .select(
            "count",
            expr("slice_month || '/' || slice_year AS by_slice"),
            format_string(
                "%02d/%04d", temporal.split_month("date_text"), "split_year"
            ).alias("by_split"),
            expr("nvl2(parsed, month_label, NULL) AS by_parse"),
        )
        .unpivot("count", None, "reading", "label")
    )
    methods = ["by_slice", "by_split", "by_parse"]
    counts = month_labels.groupBy("label").pivot("reading", methods).sum("count")

    months = temporal.month_numbers(first_year, last_year)
    calendar = records.sparkSession.range(months.start, months.stop).select(
        *temporal.year_and_month("id")
    )
    return (
        calendar.join(
            counts, expr("label = format_string('%02d/%04d', month, year)"), "left"
        )
        .fillna(0, methods)
        .selectExpr(
            "year",
            "month",
            *methods,
            "by_slice = by_split AND by_split = by_parse AS agree"
        )
    )


def column_profile(
    records: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile each text column: null, blank and exact distinct counts, maximum length and mode.

    All columns are profiled in one scan, and the shuffle is partitioned by column name and value.
    """
    unpivoted = records.unpivot([], list(columns), "column_name", "value")
    profiles = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
            F.sum(when(is_blank("value"), col("count"))).alias("blank_rows"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            weighted_mode("value").alias("top_value"),
            expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_rows"),
        )
    )
    column_names = records.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return column_names.join(profiles, "column_name", "left").fillna(
        0, ["null_rows", "blank_rows", "distinct_values", "top_rows"]
    )
