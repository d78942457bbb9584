"""Parse and validate individual CSV lines to detect errors that a CSV reader would tolerate.

Fields are enclosed in double quotes, and embedded quotes are escaped by doubling. The patterns use
possessive quantifiers, so lines of any length match in linear time and constant stack space.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    rlike,
    transform,
    when,
)

from blotter.functions.text import ColumnOrName

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_WELL_FORMED_FIELD = rf'(?:"{_QUOTED_BODY}"|[^,"]*+)'
_WELL_FORMED_LINE = rf"^{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"


def is_well_formed(line: ColumnOrName) -> Column:
    """Check that every comma-separated field is either free of quotes or properly quoted."""
    return rlike(line, lit(_WELL_FORMED_LINE))


def close_open_quote(line: ColumnOrName) -> Column:
    """Append a closing quote if the line was truncated inside a quoted field."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return concat(line, repeat(lit('"'), quote_count % 2))


def raw_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote runs to the end of the line."""
    sep_pattern = re.escape(separator)
    field_pattern = rf'{sep_pattern}((?:"{_QUOTED_BODY}"?)?[^{sep_pattern}]*+)'
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern))


def field_values(line: ColumnOrName, separator: str = ",", escape: str = '"') -> Column:
    """Split a line into unquoted fields, null where empty. All other characters are preserved."""
    sep_pattern = re.escape(separator)
    escaped_quote = re.escape(escape) + '"'
    body_pattern = rf'(?:{escaped_quote}|[^"])*+'
    field_pattern = rf'{sep_pattern}((?:"{body_pattern}"?)?[^{sep_pattern}]*+)'

    def unquote(raw: Column) -> Column:
        unescaped = replace(
            regexp_extract(raw, f'^"({body_pattern})', 1), lit(escape + '"'), lit('"')
        )
        value = when(raw.startswith('"'), unescaped).otherwise(raw)
        return when(value != "", value)

    fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern))
    return transform(fields, unquote)


def header_names(line: ColumnOrName, separator: str = ",") -> Column:
    """Parse a header line into unquoted, lowercase column names."""
    return field_values(lower(line), separator)
