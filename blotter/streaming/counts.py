"""Streaming counts. A late report updates the count it belongs to, regardless of its age."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import parse_date
from blotter.operators.changes import get_new_reports
from blotter.operators.grid import join_areas
from blotter.operators.typed import (
    filter_by_year_range,
    filter_valid_time,
    with_coordinates,
)
from blotter.streaming.sinks import UpsertTable


def category_counts(records: DataFrame, path: str) -> UpsertTable:
    """Count records per district and category, and track each group's latest valid date."""
    keys = ["pddistrict", "category"]
    counts = records.groupBy(*keys).agg(
        count("*").alias("count"), F.max(parse_date("date_text")).alias("latest_date")
    )
    return UpsertTable(counts, path, keys)


def hourly_district_counts(feed: DataFrame, path: str) -> UpsertTable:
    """Count new reports per district, incident date and hour."""
    keys = ["day", "hour", "pddistrict"]
    counts = (
        get_new_reports(filter_valid_time(filter_by_year_range(feed)), *keys)
        .groupBy(*keys)
        .count()
    )
    return UpsertTable(counts, path, keys)


def area_sliding_counts(
    feed: DataFrame,
    areas: DataFrame,
    path: str,
    length: str = "24 hours",
    every: str = "6 hours",
    city: City = CITY,
) -> UpsertTable:
    """Count new reports per monitored area in sliding windows over ``sent_at``."""
    reports = join_areas(
        with_coordinates(get_new_reports(feed, "sent_at", "x", "y")), areas, city
    )
    counts = (
        reports.groupBy("area_id", window("sent_at", length, every))
        .count()
        .selectExpr("area_id", "window.start AS window_start", "count")
    )
    return UpsertTable(counts, path, ["area_id", "window_start"])


def address_bursts(
    feed: DataFrame, path: str, gap: timedelta = timedelta(hours=6)
) -> UpsertTable:
    """Sessionize new reports by address, starting a new session after inactivity over ``gap``.

    Without a watermark, a session window would rewrite every session in every micro-batch. The
    stream instead aggregates into tumbling windows (slots) of length ``gap``, which cannot span
    two sessions. Slots are merged into sessions on read, so a late message can join two sessions
    by updating a single slot, and a high-volume address needs only one row per slot.
    """
    slots = (
        get_new_reports(feed.filter("address IS NOT NULL"), "address", "sent_at")
        .groupBy("address", window("sent_at", f"{gap.total_seconds()} seconds"))
        .agg(*_time_range_columns("sent_at", "sent_at"), count("*").alias("count"))
        .selectExpr("address", "window.start AS slot", "first_at", "last_at", "count")
    )
    return UpsertTable(
        slots, path, ["address", "slot"], view=partial(_sessionize_slots, gap=gap)
    )


def _sessionize_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    address_window = Window.partitionBy("address").orderBy("slot")
    idle_time = col("first_at") - lag("last_at").over(address_window)
    return (
        slots.withColumn("opens", idle_time > lit(gap))
        .withColumn("burst", count_if("opens").over(address_window))
        .groupBy("address", "burst")
        .agg(*_time_range_columns("first_at", "last_at"), F.sum("count").alias("count"))
        .drop("burst")
    )


def _time_range_columns(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")]
