"""Compute corpus-wide aggregates by key and return them to the chunks that contain each key.

This is a group-by followed by a join back, for about as many keys as the corpus has words. One row
per key would be several times larger than the text, so keys are shuffled as packed arrays instead:

1. Each chunk pre-aggregates its values and range-partitions its keys into one request per shard.
2. Each shard aggregates the requests from all chunks and responds with values only, in request order.
3. The responses are joined back to their chunk with a cogroup.

Each key is sent once per chunk regardless of its frequency, which avoids hot keys. Shards are sized
for a million keys and compare 48 bits of each, so fewer than one key in a hundred million collides.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from blotter.llm.batches import (
    binary_array,
    flat_bytes,
    group_hashes,
    lengths_to_offsets,
    run_bounds,
    expand_group_values,
)
from blotter.workspace import materialize

# Extracts the unsigned 64-bit keys from a chunk row, along with one value per occurrence.
EntriesFn = Callable[[dict], tuple[np.ndarray, np.ndarray]]

# Reduces each segment of values to one value, given the segment start offsets. Must be associative.
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_KEY_BYTES = 6


def store_chunks(chunks: DataFrame) -> DataFrame:
    """Add a ``chunk`` ID and materialize the chunks to shared storage so that the IDs are stable."""
    return materialize(
        chunks.withColumn("chunk", monotonically_increasing_id()), "chunks"
    )


def merge_across_chunks(
    chunks: DataFrame,
    entries: EntriesFn,
    merge: MergeFn,
    max_keys: int,
    keys_per_shard: int = 1_000_000,
) -> DataFrame:
    """Aggregate values by key across all chunks and return the materialized responses.

    ``max_keys`` is an upper bound on the total number of entries and determines the shard count.
    """
    shards = 1 + max_keys // keys_per_shard
    build_requests = partial(
        _build_requests, entries=entries, merge=merge, shards=shards
    )
    responses = (
        chunks.mapInArrow(
            build_requests, "chunk long, shard long, keys binary, values binary"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda requests: _build_responses(requests, merge),
            "chunk long, shard long, values binary",
        )
    )
    return materialize(responses, "answers")


def map_with_responses(
    chunks: DataFrame,
    responses: DataFrame,
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk row and its responses."""
    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, chunk_responses: func(chunk.to_pylist()[0], chunk_responses),
        schema,
    )


def lookup_merged_values(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide aggregate for each entry of a chunk, given all of the chunk's keys."""
    packed, _ = flat_bytes(responses.sort_by("shard")["values"].combine_chunks())
    return expand_group_values(_decode_varints(packed), *group_hashes(keys))


def _build_requests(
    batches: Iterator[pa.RecordBatch], entries: EntriesFn, merge: MergeFn, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [chunk] = batch.slice(row_index, 1).to_pylist()
            keys, values = entries(chunk)
            order, bounds = group_hashes(keys)
            values = merge(values[order].astype(np.uint64), bounds[:-1])
            keys = keys[order[bounds[:-1]]]

            shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
            bounds = run_bounds(shard_ids)
            low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
            yield pa.record_batch(
                {
                    "chunk": np.full(len(bounds) - 1, chunk["chunk"]),
                    "shard": shard_ids[bounds[:-1]],
                    "keys": binary_array(low_bytes.flatten(), bounds * _KEY_BYTES),
                    "values": _encode_varints(values, bounds),
                }
            )


def _build_responses(requests: pa.Table, merge: MergeFn) -> pa.Table:
    low_bytes, offsets = flat_bytes(requests["keys"].combine_chunks())
    keys = np.pad(low_bytes.reshape(-1, _KEY_BYTES), [(0, 0), (8 - _KEY_BYTES, 0)])
    keys = keys.view("<u8").ravel()
    values = _decode_varints(flat_bytes(requests["values"].combine_chunks())[0])
    order, bounds = group_hashes(keys)
    values = expand_group_values(merge(values[order], bounds[:-1]), order, bounds)
    request_ids = requests.select(["chunk", "shard"])
    return request_ids.append_column(
        "values", _encode_varints(values, offsets // _KEY_BYTES)
    )


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment of values as LEB128: seven data bits and a continuation bit per byte."""
    thresholds = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    offsets = lengths_to_offsets(1 + np.searchsorted(thresholds, values, side="right"))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return binary_array(data, offsets[bounds])


def _decode_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    lengths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    pending = np.flatnonzero(lengths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
        bytes_read += 1
        pending = pending[lengths[pending] > bytes_read]
    return values
