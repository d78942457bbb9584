"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from blotter.functions.temporal import (
    month_number,
    month_numbers,
    parse_date,
    year_and_month,
)
from blotter.operators.changes import get_new_reports, reporting_delay
from blotter.operators.series import fill_gaps
from blotter.operators.typed import filter_by_year_range

Month = tuple[int, int]

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_incidents(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct incident numbers and addresses per district and year."""
    return records.groupBy(
        "pddistrict", F.year(parse_date("date_text")).alias("year")
    ).agg(
        count("*").alias("count"),
        _hll_estimate(_hll_sketch("incidntnum")).alias("incident_numbers"),
        _hll_estimate(_hll_sketch("address")).alias("addresses"),
    )


def monthly_address_sketches(records: DataFrame) -> DataFrame:
    """Build a record count and an HLL address sketch per category and ``period`` (month number).

    Store the result: sketches are mergeable, so any range of months can be queried from it without
    rescanning the records.
    """
    return (
        filter_by_year_range(records.filter("address IS NOT NULL"))
        .groupBy("category", month_number("day").alias("period"))
        .agg(count("*").alias("count"), _hll_sketch("address").alias("sketch"))
    )


def approx_addresses_between(
    sketches: DataFrame, first_month: Month, last_month: Month
) -> DataFrame:
    """Count records and estimate distinct addresses per category over a (year, month) range."""
    start, stop = (
        month_numbers(year, year)[month - 1]
        for year, month in (first_month, last_month)
    )
    return (
        sketches.filter(col("period").between(start, stop))
        .groupBy("category")
        .agg(
            F.sum("count").alias("count"),
            _hll_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )


def rolling_addresses(
    sketches: DataFrame,
    first_year: int = 2015,
    last_year: int = 2018,
    window_months: int = 12,
) -> DataFrame:
    """Count records and estimate distinct addresses per category over a trailing window of months.

    A category is included if it occurs in the given years or in the ``window_months`` before them.
    """
    output_periods = month_numbers(first_year, last_year)
    start = output_periods[0] - window_months
    stop = output_periods[-1]
    trailing_window = (
        Window.partitionBy("category")
        .orderBy("period")
        .rowsBetween(1 - window_months, 0)
    )
    sketches_in_range = sketches.filter(col("period").between(start, stop))
    return (
        fill_gaps(sketches_in_range, ["category"], "period", start, stop)
        .select(
            "category",
            "period",
            F.sum("count").over(trailing_window).alias("count"),
            hll_union_agg("sketch").over(trailing_window).alias("sketch"),
        )
        .filter(col("period") >= output_periods[0])
        .select(
            "category",
            *year_and_month("period"),
            "count",
            _hll_estimate(col("sketch")).alias("addresses"),
        )
    )


def frequent_addresses(
    records: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find addresses with at least ``min_share`` of the non-null-address records, in a single pass.

    ``estimate`` is accurate to within ``max_error``, as a fraction of those records. No address
    with a share below ``min_share - max_error`` is returned.
    """
    # A frequent-items sketch with m counters has an error below 3.5 / m of the row count. It is
    # sized for half the allowed error, and the threshold is midway between ``min_share`` and
    # ``min_share - max_error``. At most ``max_items`` addresses can each reach the lower share.
    num_counters = ceil(7 / max_error)
    threshold = min_share - max_error / 2
    max_items = ceil(1 / (min_share - max_error))
    return (
        records.filter("address IS NOT NULL")
        .selectExpr(
            f"approx_top_k(address, {max_items}, {num_counters}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top) AS (address, estimate)", "total")
        .filter(col("estimate") >= col("total") * threshold)
        .drop("total")
    )


def reporting_delay_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 reporting delay of new records per category, in hours.

    Each quantile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    delay_hours = reporting_delay().cast("decimal(24, 6)").cast("double") / 3600
    quantiles = percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (
        get_new_reports(feed, "category", delay_hours.alias("hours"))
        .filter("hours IS NOT NULL")
        .groupBy("category")
        .agg(count("*").alias("count"), quantiles.alias("q"))
        .selectExpr(
            "category",
            "count",
            "q[0] AS p50_hours",
            "q[1] AS p90_hours",
            "q[2] AS p99_hours",
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch would skip empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K)


def _hll_estimate(sketch: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))
