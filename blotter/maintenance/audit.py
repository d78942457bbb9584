"""Audit the headers and lines of CSV exports before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    size,
    when,
)

from blotter.functions.csv_text import header_names, is_well_formed, raw_fields
from blotter.functions.text import is_blank
from blotter.operators.joins import broadcast_if_small
from blotter.operators.typed import with_columns_once
from blotter.schema import CSV_HEADERS
from blotter.sources.versioned import VersionedTable
from blotter.workspace import checkpoint

_MALFORMED_KINDS = ("broken", "short", "long")


def audit_lines(lines: DataFrame, quarantine: VersionedTable) -> DataFrame:
    """Classify and count each file's lines, and quarantine the malformed ones.

    A file's header is its first non-blank line. A data line is *broken* if its quoting is invalid.
    Otherwise it is *short*, *good* or *long*, depending on its field count relative to the header.

    Args:
        lines: Input with columns ``file_id``, ``line_no`` and ``line_text``.
        quarantine: Table overwritten with the broken, short and long lines and their ``reason``.

    Returns:
        One row per file, with the header's field count, the number of expected columns that are
        missing, and the five line counts.
    """
    is_blank_line = is_blank("line_text")
    non_blank_line_no = when(~is_blank_line, col("line_no"))
    expected_columns = lit([name.lower() for name in CSV_HEADERS])
    header = header_names(min_by("line_text", non_blank_line_no))
    file_stats = checkpoint(
        lines.groupBy("file_id")
        .agg(
            F.min(non_blank_line_no).alias("header_no"),
            coalesce(header, array()).alias("names"),
            count_if(is_blank_line).alias("blank_lines"),
            greatest(count(non_blank_line_no) - 1, lit(0)).alias("data_lines"),
        )
        .withColumn("header_fields", size("names"))
        .withColumn("missing_columns", size(array_except(expected_columns, "names")))
        .drop("names")
    )

    field_count_diff = size(raw_fields("line_text")) - col("header_fields")
    reason = expr(
        "CASE WHEN NOT well_formed THEN 'broken'"
        " WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'long' END"
    )
    data_lines = lines.join(
        broadcast_if_small(file_stats, store=False), "file_id"
    ).filter(~is_blank_line & expr("line_no > header_no"))
    quarantine.replace(
        with_columns_once(
            data_lines,
            well_formed=is_well_formed("line_text"),
            surplus=field_count_diff,
        )
        .select("file_id", "line_no", reason.alias("reason"), "line_text")
        .filter("reason IS NOT NULL")
    )

    malformed_counts = (
        quarantine.read()
        .groupBy("file_id")
        .agg(
            *(
                expr(f"count_if(reason = '{kind}') AS {kind}_lines")
                for kind in _MALFORMED_KINDS
            )
        )
    )
    return (
        file_stats.join(malformed_counts, "file_id", "left")
        .fillna(0, [f"{kind}_lines" for kind in _MALFORMED_KINDS])
        .selectExpr(
            "file_id",
            "header_fields",
            "missing_columns",
            "blank_lines",
            "broken_lines",
            "short_lines",
            "data_lines - broken_lines - short_lines - long_lines AS good_lines",
            "long_lines",
        )
    )
