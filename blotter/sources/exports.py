"""Reader for CSV exports whose header columns vary between files."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    contains,
    decode,
    expr,
    from_csv,
    lit,
    raise_error,
    when,
)

from blotter.functions.csv_text import close_open_quote, field_values, header_names
from blotter.functions.text import is_blank
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import get_first_per_group
from blotter.operators.typed import with_columns_once
from blotter.schema import CSV_HEADERS
from blotter.workspace import checkpoint

_HEADER_SCHEMA = "source_file string, header_split bigint, header string, copies bigint"


def read_exports(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    headers: Mapping[str, str] = CSV_HEADERS,
    with_source: bool = False,
    sep: str = ",",
    escape: str = '"',
    encoding: str = "UTF-8",
    **options: str,
) -> DataFrame:
    """Read CSV files, directories or glob patterns into the twelve text columns.

    Spark's CSV reader applies one header to all files. This reader resolves columns from each
    file's own header, ignoring case and position: the first match is used, missing columns are
    null, and unmapped columns are dropped. Blank lines are skipped, empty and missing fields are
    null, extra fields are dropped, and an unclosed quote ends at the end of its line. Large files
    are still split across tasks.

    Args:
        headers: Mapping from CSV header name to output column name.
        with_source: Whether to include ``source_file``, the URI of each record's file.
        sep: The field delimiter.
        escape: The character that escapes a quote inside a quoted field. By default, quotes are
            escaped by doubling and backslashes are literal.
        encoding: The file encoding. It must use ASCII-compatible line endings.
        options: File discovery options, such as ``pathGlobFilter``.
    """
    # Files are listed only once, here, so any that arrive later are excluded entirely.
    text_df = spark.read.options(**{"recursiveFileLookup": "true", **options}).text(
        [paths] if isinstance(paths, str) else list(paths)
    )
    line = (
        col("value")
        if encoding == "UTF-8"
        else decode(text_df.value.cast("binary"), encoding)
    )
    lines = text_df.select("_metadata.file_path", "_metadata.file_block_start", line)
    lines = lines.toDF("source_file", "split", "line")

    names = header_names("header", sep)
    positions = array(
        *(array_position(names, name.lower()).cast("int") for name in headers)
    )
    file_headers = _find_file_headers(lines).withColumn("positions", positions)
    num_fields, max_copies = file_headers.agg(
        F.max(array_max("positions")), F.max("copies")
    ).first()

    data_lines = lines.filter(~is_blank("line")).join(
        broadcast_if_small(file_headers, store=False), "source_file", "left"
    )
    is_record = expr("split != header_split OR line != header")
    changed_error = raise_error(
        concat("source_file", lit(" changed while it was being read."))
    )
    data_lines = data_lines.filter(coalesce(is_record, changed_error))
    data_lines = data_lines.select("source_file", "positions", "line")
    if (max_copies or 0) > 1:
        # Without line numbers, the filter also drops records identical to the header. Restore them.
        copies_expr = "explode(array_repeat(header, int(copies - 1)))"
        data_lines = data_lines.union(
            file_headers.selectExpr("source_file", "positions", copies_expr)
        )

    exprs = [
        f"get(fields, positions[{index}] - 1) AS `{name}`"
        for index, name in enumerate(headers.values())
    ]
    records = _with_csv_fields(data_lines, num_fields or 1, sep, escape).selectExpr(
        *exprs, "source_file"
    )
    return records if with_source else records.drop("source_file")


def read_exported_incidents(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Read CSV exports with the ``incidents`` schema. ``record_id`` is null where missing."""
    records = read_exports(
        spark, paths, headers={**CSV_HEADERS, "RecordId": "record_id"}
    )
    return records.withColumn("record_id", col("record_id").try_cast("bigint"))


def _with_csv_fields(
    lines: DataFrame, num_fields: int, sep: str, escape: str
) -> DataFrame:
    """Add a ``fields`` array with at least the first ``num_fields`` values of each line.

    Spark's CSV parser truncates a line at U+FFFF and treats some leading characters as byte order
    marks. The rare lines that it might misparse fall back to a slower regex.
    """
    csv_line = close_open_quote("line") if escape == '"' else col("line")
    schema = ", ".join(f"field_{index} string" for index in range(num_fields))
    parsed = with_columns_once(
        lines, row=from_csv(csv_line, schema, {"sep": sep, "escape": escape})
    )
    is_parser_safe = F.ascii("line").between(0x20, 0x7E) & ~contains(
        "line", lit("\uffff")
    )
    fields = when(is_parser_safe, expr("array(row.*)")).otherwise(
        field_values("line", sep, escape)
    )
    return with_columns_once(parsed.withColumn("values", fields), fields=col("values"))


def _find_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, its split, and its count within that split."""
    first_splits = checkpoint(
        lines.filter("split = 0").mapInArrow(_find_split_headers, _HEADER_SCHEMA)
    )
    if first_splits.filter("header IS NULL").isEmpty():
        return first_splits
    later_splits = lines.filter("split > 0").mapInArrow(
        _find_split_headers, _HEADER_SCHEMA
    )
    candidates = first_splits.union(later_splits).filter("header IS NOT NULL")
    return checkpoint(
        get_first_per_group(candidates, ["source_file"], ["header_split"])
    )


def _find_split_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's first non-blank line and its count. ``header`` is null if all are blank."""
    split_headers = {}
    for batch in batches:
        run_ends = {
            end.as_py()
            for key in batch.columns[:2]
            for end in pc.run_end_encode(key).run_ends
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            key = batch["source_file"][start].as_py(), batch["split"][start].as_py()
            lines = batch["line"][start:end].cast(pa.binary())
            header, copies = split_headers.get(key, (None, 0))
            if header is None:
                header = next(
                    (line for line in lines if line.as_py().strip(b" ")), None
                )
            split_headers[key] = header, copies + (
                pc.sum(pc.equal(lines, header)).as_py() or 0
            )
    for (file, split), (header, copies) in split_headers.items():
        header = pa.array([header], pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "source_file": [file],
                "header_split": [split],
                "header": header,
                "copies": [copies],
            }
        )
