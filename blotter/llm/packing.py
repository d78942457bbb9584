"""Pack documents into fixed-length training sequences with first-fit decreasing bin packing.

Documents are tokenized within their input partitions and split only if longer than a sequence.
The pieces are then hash-partitioned into groups of a few megabytes, in the job's only shuffle, and
each group is packed independently. A random group has the same length distribution as the corpus,
so this is nearly as efficient as packing the whole corpus at once.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    crc32,
    expr,
    inline,
    lit,
    pmod,
    rpad,
    when,
    xxhash64,
)

from blotter.llm.batches import (
    binary_array,
    flat_bytes,
    build_struct_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places,
    run_bounds,
    slice_batches,
    select_texts,
)
from blotter.llm.tokens import release_encoder_when_idle, shared_encoder
from blotter.workspace import SMALL_BATCH_SETTINGS, default_settings

_PIECE_SCHEMA = (
    "doc_id long, repeat long, start long, length long, doc_tokens long, ids binary"
)
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, token_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""
_TIE_BREAK_COLUMNS = ("doc_id", "start", "doc_tokens", "ids")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    group_bytes: int = 8 * 1024 * 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per training sequence, with each document token in exactly one sequence.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    just that token. Duplicate rows are packed separately, rows with a null id are dropped, and
    pieces of equal length are placed in id order.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        group_bytes: Average amount of text packed together. The number of groups grows with the
            corpus, and the pieces of a very long document are spread across many groups.

    Returns:
        ``sequence_id``, unique but not consecutive; ``n_tokens``, excluding padding; ``token_ids``,
        little-endian unsigned 32-bit ids, padded to ``sequence_tokens`` unless ``n_tokens`` is a
        power of two; and ``pieces``, in order, each with ``doc_id``, its ``start`` in the
        document, ``length``, the document's ``doc_tokens`` and its ``offset`` in the sequence.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = select_texts(documents, id_col, text_col)
    with default_settings(documents.sparkSession, SMALL_BATCH_SETTINGS):
        [(estimated_bytes,)] = texts.selectExpr(
            "coalesce(sum(length(text) + 32L), 0)"
        ).collect()
    tokenize_and_split = partial(
        _split_into_pieces,
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        capacity=sequence_tokens,
        end_id=end_id,
    )
    piece_hash = xxhash64(lit(seed), "doc_id", "repeat", "start")
    sequences = (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("group", pmod(piece_hash, lit(1 + estimated_bytes // group_bytes)))
        .groupBy("group")
        .applyInArrow(
            lambda pieces: _pack_group(pieces, sequence_tokens), _SEQUENCE_SCHEMA
        )
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded_ids = rpad(
        "token_ids", (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.withColumn("token_ids", padded_ids)


def explode_pieces(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per piece, with the CRC-32 of its token ids and, optionally, the ids."""
    ids = expr("substring(token_ids, int(4 * offset + 1), int(4 * length))")
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        *([ids.alias("token_ids")] if with_ids else []),
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each size, in order, to the first bin that fits it and return the bin indices.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree. A top-down traversal finds the bin, and a bottom-up one updates its ancestors.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins.append(node - num_leaves)
        free_space[node] -= size
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus a remainder.

    The ``repeat`` column salts duplicate rows so they are spread across groups.
    """
    encoder, occurrences = None, Counter()
    for batch in slice_batches(batches):
        encoder = encoder or shared_encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        id_dtype = np.promote_types(ids.dtype, np.min_scalar_type(end_id))
        ids = np.insert(ids.astype(id_dtype, copy=False), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))

        salts = []
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            occurrences[row_key := (doc_id, zlib.crc32(ids[start:end]))] += 1
            salts.append(occurrences[row_key])

        doc_tokens = np.diff(offsets)
        piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
        doc_idx = offsets_to_parent_indices(piece_offsets)
        start = places(piece_offsets) * capacity
        length = np.minimum(capacity, doc_tokens[doc_idx] - start)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "repeat": np.array(salts)[doc_idx],
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": binary_array(ids, lengths_to_offsets(length)),
            }
        )
    release_encoder_when_idle()


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in _TIE_BREAK_COLUMNS),
    ]
    pieces = pieces.sort_by(sort_keys)
    bins = np.array(first_fit(pieces["length"].to_pylist(), capacity))
    [pieces] = (
        pieces.take(np.argsort(bins, kind="stable")).combine_chunks().to_batches()
    )
    bins.sort()

    piece_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    bin_offsets = piece_offsets[run_bounds(bins)]
    id_bytes, _ = flat_bytes(pieces["ids"])
    ids = id_bytes.view(f"<u{len(id_bytes) // piece_offsets[-1]}").astype("<u4")
    num_sequences = len(bin_offsets) - 1
    fields = {
        name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")
    }
    offset = piece_offsets[:-1] - bin_offsets[bins]
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32)
            + np.arange(num_sequences),
            "n_tokens": np.diff(bin_offsets),
            "token_ids": binary_array(ids, bin_offsets),
            "pieces": build_struct_lists(num_sequences, bins, **fields, offset=offset),
        }
    )
