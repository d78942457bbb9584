"""Repair unambiguous data quality errors so that fewer records are quarantined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    initcap,
    length,
    lit,
    overlay,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
)

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import is_clock_time, parse_date, weekday_name
from blotter.operators.typed import with_columns_once, with_coordinates
from blotter.schema import WEEKDAYS

# Regex (pattern, replacement) pairs that normalize dates to MM/dd/yyyy, applied in order.
_DATE_REWRITES = (
    (r" +\d\d?:\d\d(:\d\d)?\z", ""),
    (r"^(\d{4})-(\d\d)-(\d\d)\z", "$2/$3/$1"),
    (r"\b(\d)/", "0$1/"),
)

# Regex (pattern, replacement) pairs that normalize times to HH:mm, applied in order.
_TIME_REWRITES = (
    (r"^(\d\d)(\d\d)\z", "$1:$2"),
    (r"^(\d):", "0$1:"),
    (r"^(\d\d:\d\d):[0-5]\d\z", "$1"),
)


def repair(records: DataFrame, city: City = CITY) -> DataFrame:
    """Normalize record values and add ``repairs``, a comma-separated list of the changed columns.

    Labels and addresses are trimmed and uppercased, and an intersection's street names are sorted.
    Weekdays, dates and times in other common formats are standardized. A two-digit year expands to
    19xx or 20xx, whichever matches the stated weekday. Swapped coordinates and a missing longitude
    sign are fixed if the result is within the city bounds. Anything else is left for validation to
    catch, such as 30 February, 24:00, or a weekday that does not match the date.
    """
    derived = with_columns_once(
        with_coordinates(records),
        _date=_apply_rewrites(
            "date_text", parse_date("date_text").isNotNull(), _DATE_REWRITES
        ),
        _time=_apply_rewrites("time_text", is_clock_time("time_text"), _TIME_REWRITES),
        _weekday=_normalize_weekday(),
    )
    derived = with_columns_once(
        derived, _full_date=_expand_two_digit_year("_date", "_weekday")
    )
    derived = with_columns_once(derived, _position=_repair_coordinates(city))
    address = regexp_replace(
        _normalize_label("address"), r"\b(\d+) BLOCK OF\b", "$1 Block of"
    )
    intersection = array_join(sort_array(split(address, " +/ +")), " / ")
    repair_exprs = {
        "category": _normalize_label("category"),
        "dayofweek": coalesce("_weekday", "dayofweek"),
        "date_text": _replace_if_valid(
            "date_text", "_full_date", parse_date("_full_date").isNotNull()
        ),
        "time_text": _replace_if_valid("time_text", "_time", is_clock_time("_time")),
        "pddistrict": _normalize_label("pddistrict"),
        "resolution": _normalize_label("resolution"),
        "address": when(col("address").contains("/"), intersection).otherwise(address),
        "x": coalesce("_position.x", "x"),
        "y": coalesce("_position.y", "y"),
        "location_text": F.expr(
            "if(_position != (x, y), printf('(%s, %s)', _position.y, _position.x), location_text)"
        ),
    }
    with_repairs = with_columns_once(
        derived, **{f"_new_{name}": expr for name, expr in repair_exprs.items()}
    )
    changed_columns_sql = ", ".join(
        f"if({name} <=> _new_{name}, NULL, '{name}')" for name in repair_exprs
    )
    return with_repairs.selectExpr(
        *(
            f"_new_{name} AS {name}" if name in repair_exprs else name
            for name in records.columns
        ),
        f"concat_ws(',', {changed_columns_sql}) AS repairs",
    )


def _normalize_label(column: str) -> Column:
    return upper(trim(column))


def _normalize_weekday() -> Column:
    """Expand ``dayofweek`` from a prefix of three or more letters to the full name, else null."""
    prefix = initcap(trim("dayofweek"))
    matches = (when(lit(name).startswith(prefix), name) for name in WEEKDAYS)
    original = col("dayofweek")
    return when(original.isin(*WEEKDAYS), original).when(
        length(prefix) >= 3, coalesce(*matches)
    )


def _expand_two_digit_year(date_col: str, weekday_col: str) -> Column:
    """Expand a two-digit year if the weekday identifies the century, else keep the date as is."""
    candidates = (overlay(date_col, lit(century), 7, 0) for century in ("19", "20"))
    matches = (
        when(weekday_name(parse_date(text)) == col(weekday_col), text)
        for text in candidates
    )
    return coalesce(when(length(date_col) == 8, coalesce(*matches)), date_col)


def _apply_rewrites(
    column: str, is_valid: Column, rewrites: tuple[tuple[str, str], ...]
) -> Column:
    text = trim(column)
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return when(is_valid, col(column)).otherwise(text)


def _replace_if_valid(column: str, candidate_col: str, is_valid: Column) -> Column:
    """Return the candidate if valid, else the original. Unchanged values skip the check."""
    old, new = col(column), col(candidate_col)
    return when((new != old) & is_valid, new).otherwise(old)


def _repair_coordinates(city: City) -> Column:
    """Return the first candidate position in the city as a struct of ``x`` and ``y`` strings.

    Tries the original, swapped and negated-longitude coordinates. Returns null if none is in bounds.
    """
    x = trim("x")
    y = trim("y")
    lon = col("lon")
    lat = col("lat")

    def make_position(new_x: Column, new_y: Column) -> Column:
        return struct(new_x.alias("x"), new_y.alias("y"))

    return (
        when(city.bounds.holds(lon, lat), make_position(x, y))
        .when(city.bounds.holds(lat, lon), make_position(y, x))
        .when(city.bounds.holds(-lon, lat), make_position((-lon).cast("string"), y))
    )
