"""Exact duplicate detection for wide rows that avoids shuffling the unique ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from blotter.functions.text import fingerprint
from blotter.operators.joins import split_by_bloom_filter
from blotter.workspace import checkpoint


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are definitely unique on ``columns`` and duplicate candidates.

    Comparison is null-safe, and only a hash of each row is shuffled. Hash collisions end up among
    the candidates, so grouping those by their columns gives an exact result. ``df`` is scanned
    three times and must be deterministic.

    Args:
        also: Rows matching this condition are added to the candidates, so one scan collects both.
    """
    hashed = df.withColumn("_hash", fingerprint(columns, seed=0))
    duplicate_hashes = checkpoint(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    unique_rows, candidates = split_by_bloom_filter(
        hashed, duplicate_hashes, "_hash", also
    )
    return unique_rows.drop("_hash"), candidates.drop("_hash")
