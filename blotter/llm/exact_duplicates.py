"""Exact deduplication by byte-for-byte comparison in Patricia tries.

1. Each input task deduplicates map-side, so even a text that makes up a third of the corpus is
   shuffled only once per batch. Every row records its batch-local representative id (``claim``).
2. The distinct texts are partitioned by length and content hash, and inserted in full into one trie
   per partition, whose terminals keep the smallest id. The hash is never used to decide equality.
3. A trie that exceeds its memory budget spills subtrees to shared storage. Another pass processes
   them, with a partition count based on the spilled size.
4. A join on ``claim`` gives each row its canonical id (``owner``). Skew is bounded because no join
   key has more rows than one batch.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, when

from blotter.llm.batches import as_list, slice_batches
from blotter.llm.trie import PatriciaTrie, Terminal
from blotter.workspace import materialize

# Row states: an input row with its representative id, an unresolved text, or a resolved text.
_MEMBER, _OPEN, _SETTLED = range(3)
_ROW_SCHEMA = """state int, id long, length long, hash long, claims array<long>, copies long,
    text binary, text_sha256 string"""
_ARROW_ROW_SCHEMA = pa.schema(
    {
        "state": pa.int32(),
        "id": pa.int64(),
        "length": pa.int64(),
        "hash": pa.int64(),
        "claims": pa.list_(pa.int64()),
        "copies": pa.int64(),
        "text": pa.binary(),
        "text_sha256": pa.string(),
    }
)


def exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    trie_bytes: int = 128 * 1024 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Map each row to the canonical document among those with identical text.

    Text is not normalised, except that null is treated as an empty string. Repeated rows count
    towards the group size and get the same result. Rows with a null id are dropped.

    Args:
        keep: Whether to keep the ``"smallest"`` or the ``"largest"`` id in each group.
        trie_bytes: Memory budget for each task's trie. Affects the number of passes, not the result.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``text_sha256``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    # Bitwise NOT reverses the order of ids, and applying it again restores them.
    transform_id = bitwise_not if keep == "largest" else lambda column: column
    texts_df = documents.select(
        transform_id(documents[id_col].cast("long")).alias("id"),
        coalesce(documents[text_col].cast("binary"), lit(b"")).alias("text"),
    )
    batch_deduped_df = texts_df.filter("id IS NOT NULL").mapInArrow(
        _deduplicate_batches, _ROW_SCHEMA
    )
    all_passes_df = reduce(DataFrame.union, _run_passes(batch_deduped_df, trie_bytes))

    members_df = all_passes_df.filter(col("state") == _MEMBER).selectExpr(
        "id", "hash", "claims[0] AS claim"
    )
    canonical_df = all_passes_df.filter(col("state") == _SETTLED).selectExpr(
        "id AS owner", "hash", "explode(claims) AS claim", "copies", "text_sha256"
    )
    return members_df.join(canonical_df, ["claim", "hash"]).select(
        transform_id(col("id")).alias("doc_id"),
        transform_id(col("owner")).alias("keep_id"),
        col("copies").alias("group_size"),
        (col("id") == col("owner")).alias("kept"),
        "text_sha256",
    )


def _run_passes(df: DataFrame, trie_bytes: int) -> Iterator[DataFrame]:
    """Yield the materialized output of each pass until no spilled subtrees remain."""
    # Member rows only pass through, so salt them with their own id to avoid skew.
    df = df.repartition("length", "hash", when(col("state") == _MEMBER, col("id")))
    while True:
        output_df = materialize(
            df.mapInArrow(
                partial(_resolve_partition, trie_bytes=trie_bytes), _ROW_SCHEMA
            ),
            "owners",
        )
        yield output_df
        spilled_df = output_df.filter(col("state") == _OPEN)
        [(spilled_bytes,)] = spilled_df.selectExpr("sum(length + 1024)").collect()
        if spilled_bytes is None:
            return
        df = spilled_df.repartition(
            1 + 2 * spilled_bytes // trie_bytes, "length", "hash", lit(spilled_bytes)
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a member row per input row, and an unresolved row per distinct text in each batch."""
    for batch in slice_batches(batches, 16 * 1024 * 1024):
        trie = PatriciaTrie()
        for row_id, text in zip(batch["id"].to_pylist(), as_list(batch["text"])):
            trie.insert(Terminal(text, row_id, 1, [row_id]))
        rows = []
        for terminal in trie:
            row = _terminal_to_row(terminal, _OPEN) | {"claims": [terminal.owner]}
            member = {"state": _MEMBER, "hash": row["hash"], "claims": row["claims"]}
            rows += [row, *(member | {"id": row_id} for row_id in terminal.claims)]
        yield from _rows_to_batches(rows)


def _resolve_partition(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve a partition's texts, except those in spilled subtrees, and pass member rows through."""
    trie = PatriciaTrie()
    for batch in slice_batches(batches):
        is_unresolved = batch["state"].to_numpy() == _OPEN
        yield batch.filter(~is_unresolved).cast(_ARROW_ROW_SCHEMA)
        unresolved = batch.filter(is_unresolved).select(
            ["text", "id", "copies", "claims"]
        )
        terminals = map(
            Terminal, *(column.to_pylist() for column in unresolved.columns)
        )
        spilled = [terminal for terminal in terminals if not trie.insert(terminal)]
        while trie.size > trie_bytes and (subtree := trie.spill()):
            spilled += subtree
        yield from _rows_to_batches(
            _terminal_to_row(terminal, _OPEN) for terminal in spilled
        )
    yield from _rows_to_batches(
        _terminal_to_row(terminal, _SETTLED) for terminal in trie
    )


def _terminal_to_row(terminal: Terminal, state: int) -> dict:
    text = terminal.key
    return {
        "state": state,
        "id": terminal.owner,
        "length": len(text),
        "hash": xxhash.xxh3_64_intdigest(text) >> 1,
        "claims": sorted(set(terminal.claims)),
        "copies": terminal.copies,
        "text": text if state == _OPEN else None,
        "text_sha256": hashlib.sha256(text).hexdigest() if state == _SETTLED else None,
    }


def _rows_to_batches(
    rows: Iterable[dict], size: int = 1000
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for row in rows:
        buffer.append(row)
        if len(buffer) == size:
            yield pa.RecordBatch.from_pylist(buffer, _ARROW_ROW_SCHEMA)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _ARROW_ROW_SCHEMA)
