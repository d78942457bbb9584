"""Standard analyses of incident records by category, location, month and hour.

Each query builder returns a ``Tally``. Run one with ``monthly_counts().over(records)``, or all
of them in a single pass with ``blotter.analyses.report``. Several queries have variants that
extract the date or time differently and so handle malformed strings differently; see
``blotter.functions.temporal``. String comparisons are exact, and counts are of rows, not of
distinct incidents.
"""

import inspect
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, month, printf

from blotter.functions import temporal
from blotter.functions.geo import DOWNTOWN_A, DOWNTOWN_B_WIDE, Box
from blotter.functions.text import to_number
from blotter.operators.ranking import within_top_groups
from blotter.operators.tally import Tally, top_groups_spec, smallest_first
from blotter.operators.typed import with_date_columns

# Default filter values for the standard report.
YEARS = (2015, 2016, 2017, 2018)
THEFT = "LARCENY/THEFT"
VISIT_DATES = ("12/15/2015", "12/15/2016", "12/15/2017")
CENTRAL_DISTRICTS = ("SOUTHERN", "MISSION", "NORTHERN")


def category_counts() -> Tally:
    """Count records per category, sorted by count descending."""
    return top_groups_spec("category")


def district_counts() -> Tally:
    """Count records per district, sorted by count descending."""
    return top_groups_spec("pddistrict")


def is_on_weekday_in_box(weekday: str, box: Box) -> Column:
    """Return a predicate matching records on the given weekday inside the bounding box.

    The weekday comes from the ``dayofweek`` column, even if it disagrees with the record's date.
    """
    return (col("dayofweek") == weekday) & box.holds(to_number("x"), to_number("y"))


def weekday_area_by_year_day(
    weekday: str = "Sunday", box: Box = DOWNTOWN_B_WIDE
) -> Tally:
    """Count records for one weekday in a bounding box, per year and month-day substring.

    The default box is unbounded to the east; pass ``DOWNTOWN_B`` for the bounded version.
    """
    return Tally(
        {
            "year": temporal.tail_year("date_text"),
            "date": temporal.slice_month_day("date_text"),
        },
        where=is_on_weekday_in_box(weekday, box),
        order=["year", "date"],
    )


def weekday_area_by_date(weekday: str = "Sunday", box: Box = DOWNTOWN_A) -> Tally:
    """Count records for one weekday in a bounding box, per parsed date.

    Invalid dates are grouped under a single null key.
    """
    return Tally(
        {"incidentdate": temporal.parse_date("date_text"), "dayofweek": "dayofweek"},
        where=is_on_weekday_in_box(weekday, box),
        order=["incidentdate"],
    )


def monthly_counts_text(years: Iterable[int] = YEARS) -> Tally:
    """Count records in the given years, per year and month substring.

    Trailing text after the year is ignored.
    """
    year = temporal.slice_year("date_text")
    years = list(years)
    return Tally(
        {"month": temporal.slice_month("date_text"), "year": year},
        where=year.isin(list(map(str, years))),
        order=["year", "month"],
        months=_include_undated(col("year").isin(years)),
    )


def monthly_category_counts(
    category: str = THEFT, years: Iterable[int] = YEARS
) -> Tally:
    """Count records for one category in the given years, per year and month substring.

    Records with trailing text after the year are excluded.
    """
    year = temporal.tail_year("date_text")
    years = list(years)
    return Tally(
        {"year": year, "month": temporal.slice_month("date_text")},
        where=(col("category") == category) & year.isin(list(map(str, years))),
        order=["year", "month"],
        months=_include_undated(col("year").isin(years)),
    )


def monthly_counts(years: Iterable[int] = YEARS) -> Tally:
    """Count records per calendar month in the given years, excluding invalid dates."""
    parsed_date = temporal.parse_date("date_text")
    years = list(years)
    return Tally(
        {"year": F.year(parsed_date), "month": month(parsed_date)},
        where=F.year(parsed_date).isin(years),
        order=["year", "month"],
        precount=["date_text"],
        months=col("year").isin(years),
    )


def months_by_volume(after_year: int = 2014) -> Tally:
    """Count records per month after ``after_year``, sorted by count ascending.

    Month labels are derived by splitting the date string.
    """
    return Tally(
        {"month": temporal.month_label("date_text")},
        where=temporal.split_year("date_text") > after_year,
        order=smallest_first("month"),
        precount=["date_text"],
        months=_include_undated(col("year") > after_year),
    )


def hourly_counts() -> Tally:
    """Count records per hour of day, using the hour substring of the time."""
    return Tally({"hour": temporal.slice_hour("time_text")}, order=["hour"])


def holiday_hourly_counts(month_day: str = "12/25") -> Tally:
    """Count records per hour substring for one month-day, aggregated across all years."""
    day_filter = temporal.on_annual_days("date_text", [month_day])
    return replace(
        hourly_counts(),
        where=day_filter,
        months=_partition_filter_for_month_days([month_day]),
    )


def holiday_span_hourly_counts(month_days: Iterable[str] = ("12/31", "01/01")) -> Tally:
    """Count records per hour substring for each given month-day, sorted by month-day descending."""
    month_days = list(month_days)
    return Tally(
        {
            "hour": temporal.slice_hour("time_text"),
            "date_in_year": temporal.slice_month_day("date_text"),
        },
        where=temporal.on_annual_days("date_text", month_days),
        order=[desc("date_in_year"), "hour"],
        months=_partition_filter_for_month_days(month_days),
    )


def date_hourly_counts(dates: Iterable[str] = VISIT_DATES) -> Tally:
    """Count records per parsed hour for each given date.

    Invalid times are grouped under one null hour per date.
    """
    dates = list(dates)
    return Tally(
        {"hour": temporal.parse_hour("time_text"), "date": "date_text"},
        where=col("date_text").isin(dates),
        order=["date", "hour"],
        months=_partition_filter_for_dates(dates),
    )


def hours_by_volume(date: str = VISIT_DATES[-1]) -> Tally:
    """Count records per hour on one date, sorted by count ascending.

    Hour labels are derived by splitting the time string.
    """
    return Tally(
        {"hour": temporal.hour_label("time_text")},
        where=col("date_text") == date,
        order=smallest_first("hour"),
        months=_partition_filter_for_dates([date]),
    )


def top_districts(k: int = 3) -> Tally:
    """Count records per district and keep the top ``k`` by count."""
    return top_groups_spec("pddistrict", k)


def category_hour_counts() -> Tally:
    """Count records per category and parsed hour."""
    return Tally(
        {"category": "category", "hour": temporal.parse_hour("time_text")},
        order=["category", "hour"],
    )


def district_category_hour_counts(
    districts: Iterable[str] = CENTRAL_DISTRICTS,
) -> Tally:
    """Count records per category and parsed hour, aggregated across the given districts."""
    return replace(
        category_hour_counts(), where=col("pddistrict").isin(list(districts))
    )


def top_district_drilldown(records: DataFrame, k: int = 3) -> DataFrame:
    """Count records per category and parsed hour across the top ``k`` districts by record count."""
    return category_hour_counts().over(within_top_groups(records, "pddistrict", k))


def preview(
    records: DataFrame, years: Iterable[int] = YEARS, rows: int = 5
) -> DataFrame:
    """Return up to ``rows`` arbitrary records from the given years for manual inspection.

    The result includes the derived date columns.
    """
    return with_date_columns(records).filter(col("year").isin(list(years))).limit(rows)


QUESTIONS: dict[str, Callable[..., Tally]] = {
    builder.__name__: builder
    for builder in (
        category_counts,
        district_counts,
        weekday_area_by_year_day,
        weekday_area_by_date,
        monthly_counts_text,
        monthly_category_counts,
        monthly_counts,
        months_by_volume,
        hourly_counts,
        holiday_hourly_counts,
        holiday_span_hourly_counts,
        date_hourly_counts,
        hours_by_volume,
        top_districts,
        district_category_hour_counts,
    )
}


def standard_questions(**parameters: Any) -> dict[str, Tally]:
    """Build the fifteen count specs of the standard report, keyed by name.

    Each builder receives only the ``parameters`` its signature accepts, such as ``years``,
    ``dates``, ``box``, ``category`` and ``districts``. If ``dates`` is given, ``date`` defaults to
    its last element.
    """
    if "dates" in parameters:
        parameters.setdefault("date", parameters["dates"][-1])
    accepted_params = {
        name: inspect.signature(builder).parameters
        for name, builder in QUESTIONS.items()
    }
    if unknown_params := set(parameters).difference(*accepted_params.values()):
        raise TypeError(
            f"No standard question takes {', '.join(sorted(unknown_params))}."
        )
    return {
        name: builder(
            **{
                key: value
                for key, value in parameters.items()
                if key in accepted_params[name]
            }
        )
        for name, builder in QUESTIONS.items()
    }


def _include_undated(months: Column) -> Column:
    """Extend a partition filter to include records with a null year.

    An invalid date can still match a string predicate, so these records must not be pruned.
    """
    return months | isnull("year")


def _partition_filter_for_dates(dates: list[str]) -> Column:
    month_year = printf(lit("%02d/%04d"), "month", "year")
    return _include_undated(month_year.isin([date[:3] + date[6:] for date in dates]))


def _partition_filter_for_month_days(month_days: list[str]) -> Column:
    return _include_undated(
        printf(lit("%02d"), "month").isin([month_day[:2] for month_day in month_days])
    )
