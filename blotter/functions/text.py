"""Column expressions for splitting, parsing, hashing and validating strings."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    ltrim,
    nanvl,
    regexp_substr,
    split,
    startswith,
    trim,
    typeof,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def split_field(text: ColumnOrName, separator: str, index: int) -> Column:
    """Return the raw field at zero-based ``index``, or null if there are too few fields."""
    return get(split(text, re.escape(separator)), index)


def concat_fields(separator: str, first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Concatenate fields with ``separator``. Unlike ``concat_ws``, nulls propagate."""
    return concat(
        first, *(part for field in others for part in (lit(separator), field))
    )


def to_number(value: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace; null if invalid.

    Non-decimal characters are rejected first because the cast would accept ``NaN`` and ``0x1p3``.
    Numeric columns are only cast, so filters on them can still be pushed down to the scan.
    """
    value = as_column(value)
    number = value.try_cast("double")
    # x % inf is x for finite values and NaN for infinite ones.
    finite = nanvl(number % math.inf, lit(None))
    is_decimal = value.cast("string").rlike(r"^[-+.\deE\s]*+\z")
    return when(typeof(value) != "string", number).when(is_decimal, finite)


def to_integer(text: ColumnOrName) -> Column:
    """Parse a string as a 32-bit integer, ignoring surrounding spaces; null if invalid."""
    return regexp_substr(text, lit(r"^ *[+-]?\d+ *\z")).try_cast("int")


def fingerprint(columns: Sequence[str], seed: int) -> Column:
    """Hash the columns to 64 bits. Spark's hashes skip nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"`{column}`, isnull(`{column}`)" for column in columns)
    return expr(f"xxhash64({seed:d}, {hash_args})")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only spaces. Nulls propagate."""
    return trim(text) == ""


def is_arrest(resolution: ColumnOrName = "resolution") -> Column:
    """Check whether the resolution is any kind of arrest. A null resolution returns false."""
    return startswith(resolution, lit("ARREST")).eqNullSafe(True)


def is_incident_number(number: ColumnOrName = "incidntnum") -> Column:
    """Check whether the incident number is valid, meaning neither empty nor all zeros."""
    return ltrim(number, lit("0")) != ""
