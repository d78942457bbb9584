"""Three ways to extract values from a record's date and time strings.

*Slicing* takes characters at fixed positions, *splitting* takes delimited fields, and *parsing*
accepts only a valid date or time in the exact format. They agree on well-formed, zero-padded input
and differ on everything else, so each analysis documents which one it uses.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    elt,
    floor,
    lit,
    make_dt_interval,
    month,
    rlike,
    startswith,
    substr,
    substring,
    substring_index,
    try_to_date,
    try_to_timestamp,
    weekday,
    when,
    year,
)

from blotter.functions.text import (
    ColumnOrName,
    as_column,
    concat_fields,
    split_field,
    to_integer,
)
from blotter.schema import WEEKDAYS

# Formats of the published Date and Time columns.
DATE_FORMAT = "MM/dd/yyyy"
TIME_FORMAT = "HH:mm"

_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_TIME_PATTERN = r"^(?:[01]\d|2[0-3]):[0-5]\d\z"


def slice_month(date_text: ColumnOrName) -> Column:
    """Extract the month substring (characters 1 to 2)."""
    return substring(date_text, 1, 2)


def slice_month_day(date_text: ColumnOrName) -> Column:
    """Extract the ``MM/dd`` substring (characters 1 to 5)."""
    return substring(date_text, 1, 5)


def slice_year(date_text: ColumnOrName) -> Column:
    """Extract the year substring (characters 7 to 10)."""
    return substring(date_text, 7, 4)


def tail_year(date_text: ColumnOrName) -> Column:
    """Extract the year and any trailing text (character 7 onwards)."""
    return substr(date_text, lit(7))


def slice_hour(time_text: ColumnOrName) -> Column:
    """Extract the hour substring (characters 1 to 2)."""
    return substring(time_text, 1, 2)


def month_label(date_text: ColumnOrName) -> Column:
    """Concatenate the raw month and year fields: ``7/14/2016`` becomes ``7/2016``."""
    return concat_fields(
        "/", split_field(date_text, "/", 0), split_field(date_text, "/", 2)
    )


def split_month(date_text: ColumnOrName) -> Column:
    """Return the month (first field) as an integer, or null if it is not one."""
    return to_integer(split_field(date_text, "/", 0))


def split_year(date_text: ColumnOrName) -> Column:
    """Return the year (third field) as an integer, or null if it is missing or not one."""
    return to_integer(split_field(date_text, "/", 2))


def hour_label(time_text: ColumnOrName) -> Column:
    """Return the substring before the first colon, or the whole string if there is no colon."""
    return substring_index(time_text, ":", 1)


def parse_date(date_text: ColumnOrName, date_format: str = DATE_FORMAT) -> Column:
    """Parse a date string, returning null unless it is a valid date in exactly the given format.

    The default format is rearranged to ISO and cast, which is faster than the general parser and
    does not depend on the session's time zone or parser policy.
    """
    if date_format != DATE_FORMAT:
        return try_to_date(date_text, date_format)
    day_of_month = substring(date_text, 4, 2)
    iso_date = concat_ws(
        "-", slice_year(date_text), slice_month(date_text), day_of_month
    )
    return when(rlike(date_text, lit(_DATE_PATTERN)), iso_date.try_cast("date"))


def is_clock_time(time_text: ColumnOrName) -> Column:
    """Check whether the string is exactly ``HH:mm`` from 00:00 to 23:59. Nulls propagate."""
    return rlike(time_text, lit(_TIME_PATTERN))


def parse_time(time_text: ColumnOrName, time_format: str = TIME_FORMAT) -> Column:
    """Parse a time as a timestamp on 1970-01-01 in the session time zone, or null if invalid."""
    parsed = try_to_timestamp(time_text, lit(time_format))
    return (
        when(is_clock_time(time_text), parsed) if time_format == TIME_FORMAT else parsed
    )


def parse_hour(time_text: ColumnOrName) -> Column:
    """Parse the hour (0 to 23), or null if invalid. No date is used, so DST has no effect."""
    return when(is_clock_time(time_text), slice_hour(time_text).try_cast("int"))


def minute_of_day(time_text: ColumnOrName) -> Column:
    """Return the minutes since midnight, or null if the time is invalid."""
    return parse_hour(time_text) * 60 + substring(time_text, 4, 2).try_cast("int")


def occurred_at(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine date and time into a DST-free ``timestamp_ntz``, or null if either is invalid."""
    since_midnight = make_dt_interval(mins=minute_of_day(time_text))
    return parse_date(date_text).cast("timestamp_ntz") + since_midnight


def on_annual_days(date_text: ColumnOrName, month_days: Iterable[str]) -> Column:
    """Check whether the date starts with any of the given ``MM/dd`` values, regardless of year."""
    matches = (startswith(date_text, lit(f"{month_day}/")) for month_day in month_days)
    return reduce(or_, matches, lit(False))


def weekday_name(day: ColumnOrName) -> Column:
    """Return the English weekday name, spelled as in clean records."""
    return elt(weekday(day) + 1, *map(lit, WEEKDAYS))


def month_number(day: ColumnOrName) -> Column:
    """Return the months since the start of year 0, so month arithmetic can use integers."""
    return year(day) * 12 + month(day) - 1


def month_numbers(first_year: int, last_year: int) -> range:
    """Return the ``month_number`` of every month in the inclusive range of years."""
    return range(first_year * 12, (last_year + 1) * 12)


def year_and_month(month_index: ColumnOrName) -> list[Column]:
    """Convert a ``month_number`` to ``year`` and ``month`` (1 to 12) columns."""
    month_index = as_column(month_index)
    return [
        floor(month_index / 12).cast("int").alias("year"),
        (month_index % 12 + 1).cast("int").alias("month"),
    ]
