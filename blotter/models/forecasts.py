"""Forecasts for staffing and patrol planning, returned alongside the actual counts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    dayofmonth,
    desc,
    explode,
    expr,
    greatest,
    lit,
    month,
    trunc,
    try_divide,
    weekday,
    when,
)

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import month_number, month_numbers
from blotter.operators.grid import CELL, with_cell
from blotter.operators.ranking import get_top_k_per_group
from blotter.operators.typed import count_by_day, filter_by_year_range
from blotter.workspace import checkpoint


def forecast_district_daily_counts(
    records: DataFrame,
    districts: DataFrame,
    year: int = 2018,
    half_life_years: float = 5,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` record counts per listed district and day of ``year``.

    The forecast is the district's weekday mean multiplied by a citywide seasonal factor for the
    month and day of the year. The history covers every day of each earlier month that has at least
    one record, with weights that decay exponentially with a half-life of ``half_life_years``.
    """
    counts = checkpoint(count_by_day(records, ["pddistrict"], last_year=year))
    observed_months = collect_set(trunc("day", "month"))
    forecast_months = expr(
        f"transform(sequence(1, 12), month -> make_date({year}, month, 1))"
    )
    months = counts.agg(array_union(observed_months, forecast_months)).scalar()
    series = checkpoint(
        districts.select("pddistrict", months.alias("months"))
        .selectExpr("pddistrict", "explode(months) AS month")
        .selectExpr("pddistrict", "explode(sequence(month, last_day(month))) AS day")
        .join(counts, ["pddistrict", "day"], "left")
        .fillna(0, "count")
    )
    is_history = F.year("day") < year
    age_in_half_lives = (year - F.year("day")) / half_life_years
    series = series.withColumn(
        "weight", when(is_history, F.pow(0.5, age_in_half_lives))
    )
    weekday_mean = coalesce(
        _weighted_mean("count", Window.partitionBy("pddistrict", weekday("day"))),
        lit(0),
    )
    city_series = series.groupBy("day", "weight").agg(F.sum("count").alias("total"))
    return (
        series.withColumn("usual", weekday_mean)
        .filter(~is_history)
        .join(_estimate_seasonality(city_series), "day")
        .selectExpr(
            "pddistrict", "day", "count AS actual", "usual * season AS forecast"
        )
    )


def hotspots(
    records: DataFrame,
    year: int = 2018,
    cells: int = 50,
    half_life_months: float = 12,
    city: City = CITY,
) -> DataFrame:
    """Return the predicted hotspot cells for each month of ``year``, with ``actual`` counts.

    Cells are ranked by a weighted count of all their earlier records, with weights that decay
    exponentially with a half-life of ``half_life_months``.
    """
    months = month_numbers(year, year)
    counts = (
        with_cell(filter_by_year_range(records, last_year=year), city)
        .groupBy(*CELL, month_number("day").alias("period"))
        .count()
    )
    # Integer weights keep the ranking independent of summation order.
    weight_sql = f"bigint(1e6 * pow(0.5, (target - period) / {half_life_months}))"
    target_months = expr(f"sequence(greatest(period, {months[0]}), {months[-1]})")
    scores = (
        counts.withColumn("target", explode(target_months))
        .groupBy("target", *CELL)
        .agg(
            expr(f"sum(count * {weight_sql}) FILTER (WHERE period < target) AS score"),
            expr("sum(if(period = target, count, 0)) AS actual"),
        )
        .filter("score IS NOT NULL")
    )
    return get_top_k_per_group(
        scores, ["target"], [desc("score"), *CELL], cells
    ).selectExpr("target % 12 + 1 AS month", "rank", *CELL, "actual")


def _estimate_seasonality(city_series: DataFrame) -> DataFrame:
    """Estimate the ``season`` factor for each ``day`` from rows with a non-null ``weight``."""
    # There is only one row per calendar day, so use a single partition to avoid a shuffle per window.
    ratios = city_series.repartition(1).withColumnRenamed("total", "ratio")
    for partition_key in (weekday("day"), F.year("day")):
        group_mean = _weighted_mean("ratio", Window.partitionBy(partition_key))
        ratios = ratios.withColumn("ratio", try_divide("ratio", group_mean))
    month_window = Window.partitionBy(month("day"))
    day_window = Window.partitionBy(month("day"), dayofmonth("day"))
    ratios = ratios.withColumn("season", _shrink_mean_ratio(month_window, lit(1.0)))
    return ratios.select(
        "day", _shrink_mean_ratio(day_window, col("season")).alias("season")
    )


def _shrink_mean_ratio(window: WindowSpec, prior: Column) -> Column:
    """Shrink the window's mean ratio towards ``prior``, fully if within two standard errors."""
    mean = _weighted_mean("ratio", window)
    deviation = mean - prior
    effective_sample_size = try_divide(
        F.sum("weight").over(window), _weighted_mean("weight", window)
    )
    variance = greatest(_weighted_mean("ratio * ratio", window) - mean * mean, lit(0.0))
    squared_margin = when(
        effective_sample_size > 1.01, 4 * variance / (effective_sample_size - 1)
    )
    shrinkage_factor = greatest(
        1 - try_divide(squared_margin, deviation * deviation), lit(0.0)
    )
    return coalesce(prior + shrinkage_factor * deviation, prior)


def _weighted_mean(value_sql: str, window: WindowSpec) -> Column:
    """Average a SQL expression by ``weight`` over ``window``, skipping rows where either is null."""
    weighted_sum, total_weight = (
        expr(f"sum(weight * {term})")
        for term in (value_sql, f"nvl2({value_sql}, 1, 0)")
    )
    return try_divide(weighted_sum.over(window), total_weight.over(window))
