"""Daily, monthly and yearly trends in record counts. Records without a valid date are excluded.

Every analysis aggregates first, so window functions run over one row per group and period. Window
size is therefore bounded by the date range rather than by the number of records.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from blotter.functions.geo import DOWNTOWN_A, DOWNTOWN_B, DOWNTOWN_B_WIDE, Box
from blotter.functions.temporal import (
    month_number,
    month_numbers,
    parse_date,
    year_and_month,
)
from blotter.operators.ranking import get_first_per_group
from blotter.operators.series import fill_gaps
from blotter.operators.typed import count_by_day, filter_by_year_range, with_coordinates
from blotter.schema import WEEKDAYS
from blotter.workspace import checkpoint

Years = tuple[int, int]

DOWNTOWN_BOXES = {
    "box_a": DOWNTOWN_A,
    "box_b_wide": DOWNTOWN_B_WIDE,
    "box_b": DOWNTOWN_B,
}


def monthly_series(
    records: DataFrame, keys: list[str], first_year: int, last_year: int
) -> DataFrame:
    """Count records per group and ``period`` (a month number), filling missing months with 0."""
    months = month_numbers(first_year, last_year)
    filtered = filter_by_year_range(records, first_year, last_year)
    counts = filtered.groupBy(*keys, month_number("day").alias("period")).count()
    return fill_gaps(counts, keys, "period", months[0], months[-1])


def observed_series(records: DataFrame, is_observed: Column) -> DataFrame:
    """Count records per category and observed ``period``, filling missing combinations with 0.

    ``is_observed`` is a predicate on ``days``, a month's number of distinct dates across the whole
    table. It excludes months before the data begins and those with only placeholder or outlier
    dates.
    """
    daily = checkpoint(count_by_day(records, ["category"]))
    daily = daily.withColumn("period", month_number("day"))
    months = daily.groupBy("period").agg(count_distinct("day").alias("days"))
    months = checkpoint(months.withColumn("observed", is_observed).filter("observed"))
    counts = daily.join(months, "period", "left_semi").select(
        "category", "period", "count"
    )
    zero_counts = (
        counts.select("category")
        .distinct()
        .withColumn("periods", months.agg(collect_list("period")).scalar())
        .selectExpr("category", "explode(periods)", "0L")
    )
    return (
        counts.union(zero_counts)
        .groupBy("category", "period")
        .agg(F.sum("count").alias("count"))
    )


def seasonal_adjustment(records: DataFrame, min_days: int = 7) -> DataFrame:
    """Decompose each category's monthly count into ``trend`` * ``seasonal`` * ``remainder``.

    Only months with at least ``min_days`` distinct dates in the table are included. ``trend`` is
    the centred 12-month moving average, and is null unless all thirteen months in its window are
    observed. ``seasonal`` is the calendar month's mean ratio of count to trend, normalised so that
    the twelve factors average 1, and is null unless all twelve are known. ``adjusted`` is the
    seasonally adjusted count.
    """
    period_window = Window.partitionBy("category").orderBy("period")
    outer_window, inner_window = (
        period_window.rangeBetween(-radius, radius) for radius in (6, 5)
    )
    trend = (F.sum("count").over(outer_window) + F.sum("count").over(inner_window)) / 24
    month_window = Window.partitionBy("category", col("period") % 12)
    first_factor = when(
        col("period") == F.min("period").over(month_window), col("factor")
    )
    category_window = Window.partitionBy("category")
    mean_factor = when(
        count("once").over(category_window) == 12, avg("once").over(category_window)
    )
    return (
        observed_series(records, col("days") >= min_days)
        .withColumn("trend", when(count("*").over(outer_window) == 13, trend))
        .withColumn("factor", avg(try_divide("count", "trend")).over(month_window))
        .withColumn("once", first_factor)
        .withColumn("seasonal", try_divide("factor", mean_factor))
        .select("category", *year_and_month("period"), "count", "trend", "seasonal")
        .withColumn("adjusted", try_divide("count", "seasonal"))
        .withColumn("remainder", try_divide("adjusted", "trend"))
    )


def year_over_year(
    records: DataFrame, first_year: int = 2015, last_year: int = 2018
) -> DataFrame:
    """Compute each category's monthly count, year-over-year change and share of the month's total.

    ``change`` and ``share`` are null when their denominator is 0.
    """
    prior_count = lag("count", 12).over(
        Window.partitionBy("category").orderBy("period")
    )
    month_total = F.sum("count").over(Window.partitionBy("period"))
    return (
        monthly_series(records, ["category"], first_year - 1, last_year)
        .withColumn("prior_count", prior_count)
        .filter("prior_count IS NOT NULL")
        .select(
            "category",
            *year_and_month("period"),
            "count",
            "prior_count",
            expr("try_divide(count - prior_count, prior_count) AS change"),
            try_divide("count", month_total).alias("share"),
        )
    )


def category_shift(
    records: DataFrame,
    before: Years = (2013, 2014),
    peak: Years = (2015, 2017),
    after: Years = (2018, 2018),
) -> DataFrame:
    """Compare each category's records per calendar day before, during and after a peak.

    The ratios show which categories drove the peak: ``rise`` is ``rate_peak / rate_before`` and
    ``fall`` is ``rate_after / rate_peak``. Each is null when its denominator is 0.
    """
    periods = {"rate_before": before, "rate_peak": peak, "rate_after": after}
    years = {
        year for first, last in periods.values() for year in range(first, last + 1)
    }
    rates = [
        expr(
            f"sum(if(year(day) BETWEEN {first} AND {last}, count, 0)) / {_count_days_in_years(first, last)}"
        ).alias(name)
        for name, (first, last) in periods.items()
    ]
    return (
        count_by_day(records, ["category"], min(years), max(years))
        .filter(F.year("day").isin(sorted(years)))
        .groupBy("category")
        .agg(*rates)
        .selectExpr(
            "*",
            "try_divide(rate_peak, rate_before) AS rise",
            "try_divide(rate_after, rate_peak) AS fall",
        )
    )


def linear_trends(
    records: DataFrame, first_year: int = 2015, last_year: int = 2018
) -> DataFrame:
    """Fit a least-squares line to the monthly counts of each district and category.

    Months are indexed from 0, so ``slope`` is in records per month and ``intercept`` is the fitted
    count for the first month. ``r_squared`` is null for a constant series.
    """
    keys = ["pddistrict", "category"]
    month_index = col("period") - month_numbers(first_year, last_year).start
    has_variance = F.min("count") < F.max("count")
    return (
        monthly_series(records, keys, first_year, last_year)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            regr_slope("count", month_index).alias("slope"),
            regr_intercept("count", month_index).alias("intercept"),
            when(has_variance, regr_r2("count", month_index)).alias("r_squared"),
        )
    )


def level_shifts(records: DataFrame, min_score: float = 3) -> DataFrame:
    """Find the start month of each category's strongest upward and downward level shift.

    The twelve months starting at a candidate month are compared with the same months a year
    earlier, which cancels seasonality. Only ``months`` observed in both years are used; a month is
    observed if it has at least half as many distinct dates as the table's most complete month.
    ``score`` is the difference between the two sums in Poisson standard errors. Shifts below
    ``min_score`` are dropped, and ties go to the earliest month.
    """
    period_window = Window.partitionBy("category").orderBy("period")
    forward_window = period_window.rangeBetween(0, 11)
    shifts = (
        observed_series(records, expr("2 * days >= max(days) OVER ()"))
        .withColumn(
            "earlier", F.sum("count").over(period_window.rangeBetween(-12, -12))
        )
        .withColumn("months", count("earlier").over(forward_window))
        .withColumn("year_before", F.sum("earlier").over(forward_window))
        .withColumn(
            "year_after", expr("sum(nvl2(earlier, count, NULL))").over(forward_window)
        )
        .selectExpr(
            "*",
            "if(year_after > year_before, 'rise', 'fall') AS direction",
            "try_divide(abs(year_after - year_before), sqrt(year_after + year_before)) AS score",
        )
        .filter(col("score") >= min_score)
    )
    keys = ["category", "direction"]
    top_shifts = get_first_per_group(shifts, keys, [desc("score"), "period"])
    metric_cols = ["year_before", "year_after", "score", "months"]
    return top_shifts.select(*keys, *year_and_month("period"), *metric_cols)


def daily_spikes(
    records: DataFrame,
    first_day: date = date(2015, 1, 1),
    last_day: date = date(2018, 12, 31),
    baseline_days: int = 28,
    deviations: int = 3,
) -> DataFrame:
    """Return each district's gap-filled daily counts with spikes flagged.

    ``baseline`` and ``deviation`` are the mean and population standard deviation of the preceding
    ``baseline_days`` days. A spike is strictly more than ``deviations`` standard deviations above
    the baseline. The check uses exact integer arithmetic, so a count exactly on the threshold is
    never flagged.
    """
    # Map out-of-range dates to the day before the first baseline so their districts still appear.
    start = first_day - timedelta(days=baseline_days + 1)
    day = when(col("day").between(start, last_day), col("day")).otherwise(start)
    counts = (
        count_by_day(records.filter("pddistrict IS NOT NULL"), ["pddistrict"])
        .groupBy("pddistrict", day.alias("day"))
        .agg(F.sum("count").alias("count"))
    )
    baseline_window = (
        Window.partitionBy("pddistrict").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    rolling_sums = (
        fill_gaps(counts, ["pddistrict"], "day", start, last_day)
        .withColumn(
            "total", F.sum("count").over(baseline_window).cast("decimal(16, 0)")
        )
        .withColumn(
            "squares",
            F.sum(expr("CAST(count AS decimal(14, 0)) * count")).over(baseline_window),
        )
        .filter(col("day") >= first_day)
    )
    return rolling_sums.selectExpr(
        "*",
        f"{baseline_days} * count - total AS excess",
        f"{baseline_days} * squares - total * total AS spread",
    ).selectExpr(
        "pddistrict",
        "day",
        "count",
        f"double(total) / {baseline_days} AS baseline",
        f"sqrt(spread) / {baseline_days} AS deviation",
        f"excess > 0 AND excess * excess > {deviations**2} * spread AS is_spike",
    )


def observance_uplift(
    records: DataFrame,
    observances: DataFrame,
    first_year: int = 2015,
    last_year: int = 2018,
    weeks: int = 4,
) -> DataFrame:
    """Compare the count on each occurrence of a holiday or event with the surrounding weeks.

    ``baseline`` is the mean count on the same weekday in the ``weeks`` weeks before and after.
    ``uplift`` is the day's count divided by the baseline, or null if the baseline is 0.
    """
    occurrence_weeks = (
        observances.withColumn(
            "year", expr(f"explode(sequence({first_year}, {last_year}))")
        )
        .filter("only_year IS NULL OR only_year = year")
        .withColumn("day", parse_date(expr("month_day || '/' || year")))
        .filter("day IS NOT NULL")
        .withColumn("week", expr(f"explode(sequence({-weeks}, {weeks}))"))
    )
    daily = count_by_day(records, []).selectExpr(
        "day AS counted_day", "count AS records"
    )
    return (
        occurrence_weeks.join(
            daily, expr("counted_day = date_add(day, 7 * week)"), "left"
        )
        .fillna(0, "records")
        .groupBy("observance_id", "day", "observance_name")
        .agg(
            expr("sum(records) FILTER (WHERE week = 0) AS count"),
            expr("avg(records) FILTER (WHERE week != 0) AS baseline"),
        )
        .withColumn("uplift", try_divide("count", "baseline"))
    )


def weekday_box_series(
    records: DataFrame,
    boxes: Mapping[str, Box] = DOWNTOWN_BOXES,
    weekday: str = "Sunday",
    first_year: int = 2015,
    last_year: int = 2018,
) -> DataFrame:
    """Return one row per ``weekday`` date in the year range, with a count column per bounding box.

    A record is counted only if both its date and its ``dayofweek`` column match ``weekday``.
    """
    date_spine = (
        records.sparkSession.range(_count_days_in_years(first_year, last_year))
        .selectExpr(f"date_add(make_date({first_year}, 1, 1), int(id)) AS day")
        .filter(F.weekday("day") == WEEKDAYS.index(weekday))
    )
    counts = (
        with_coordinates(
            filter_by_year_range(
                records.filter(col("dayofweek") == weekday), first_year, last_year
            )
        )
        .groupBy("day")
        .agg(
            *(
                count_if(box.holds("lon", "lat")).alias(name)
                for name, box in boxes.items()
            )
        )
    )
    return date_spine.join(counts, "day", "left").fillna(0, list(boxes)).orderBy("day")


def _count_days_in_years(first_year: int, last_year: int) -> int:
    return (date(last_year + 1, 1, 1) - date(first_year, 1, 1)).days
