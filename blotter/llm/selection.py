"""Apply an operator's filtering or sampling decisions to the source documents.

All document columns are preserved. Only the affected ids are joined to the documents, and they are
broadcast when small enough, which usually avoids shuffling the text. Rows with the same id are
treated as duplicates of one document, and rows with a null id are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, expr, struct, to_json

from blotter.operators.joins import broadcast_if_small
from blotter.workspace import checkpoint


def filter_kept_documents(
    documents: DataFrame, verdicts: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return one row per document that is not rejected by ``verdicts`` (``doc_id``, ``kept``).

    If rows with the same id differ, the document is retained when any of them is kept. The row with
    the longest JSON representation is returned, with ties broken by the greatest JSON string, so
    the result is deterministic across task retries.
    """
    affected_ids = checkpoint(
        verdicts.groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    rows = _wrap_rows(documents, id_col)
    kept_rows = rows.join(
        broadcast_if_small(affected_ids.select("doc_id"), store=False), "doc_id", "anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates = rows.join(
            broadcast_if_small(duplicate_ids, store=False), "doc_id", "semi"
        )
        longest_row = expr("max_by(row, struct(length(json), json)) AS row")
        duplicates = (
            duplicates.withColumn("json", to_json("row"))
            .groupBy("doc_id")
            .agg(longest_row)
        )
        kept_rows = kept_rows.union(duplicates)
    return kept_rows.select("row.*")


def resample_documents(
    documents: DataFrame, allocations: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Repeat each document as many times as a data mix samples it, rounding half up.

    Copies keep the original id. ``allocations`` has columns ``doc_id``, ``size`` and ``taken``.
    """
    copy_counts = allocations.groupBy("doc_id").agg(
        expr("int(coalesce(round(try_divide(sum(taken), sum(size))), 0)) AS copies")
    )
    copy_overrides = broadcast_if_small(copy_counts.filter("copies != 1"))
    rows = _wrap_rows(documents, id_col).join(copy_overrides, "doc_id", "left")
    return rows.selectExpr(
        "row", "explode(array_repeat(0, coalesce(copies, 1)))"
    ).select("row.*")


def _wrap_rows(documents: DataFrame, id_col: str) -> DataFrame:
    """Select ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions."""
    doc_id = documents[id_col].cast("long").alias("doc_id")
    return documents.select(doc_id, struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
