"""Vectorized text processing with Arrow and NumPy, avoiding per-word Python loops in tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SLICE_BYTES = 2 * 1024 * 1024


def select_texts(
    documents: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` as valid UTF-8 bytes and ``extra_cols``, dropping null ids."""
    text = make_valid_utf8(coalesce(documents[text_col].cast("string"), lit("")))
    return documents.select(
        documents[id_col].cast("long").alias("doc_id"),
        text.cast("binary").alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    ).filter("doc_id IS NOT NULL")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``size`` bytes of ``text``.

    Python workers are reused across tasks, so unused Arrow memory is released after each slice.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = run_bounds(lengths_to_offsets(lengths)[:-1] // size)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort uint64 hashes, and the group boundaries in sorted order.

    Sorting values is several times faster than argsort, so each hash's index is packed into its low
    bits. A stable argsort then fixes any misordered hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sorted_hashes = hashes[order := order[np.argsort(sorted_hashes, kind="stable")]]
    return order, run_bounds(sorted_hashes)


def expand_group_values(
    values: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Expand per-group values to one per hash, in the input order of ``group_hashes``."""
    expanded = np.empty(len(order), values.dtype)
    expanded[order] = np.repeat(values, np.diff(bounds))
    return expanded


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary or string array."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in ``sorted_array``, and their indices in that array."""
    indices = np.searchsorted(sorted_array, values)
    found = indices < len(sorted_array)
    found[found] = sorted_array[indices[found]] == values[found]
    return found, indices[found]


def as_list(values: pa.Array) -> list:
    """Convert a binary or string array to a list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    shifted = values >> 30
    mixed = values ^ shifted
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        mixed *= np.uint64(factor)
        mixed ^= np.right_shift(mixed, shift, out=shifted)
    return mixed


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a uint64 hash of each value in a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(values)), np.uint64, len(values)
    )


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token. Each text is left-padded."""
    ngrams = hashes
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(n - 1):
        previous = np.roll(ngrams, 1)
        previous[text_starts] = 1
        ngrams = mix64(previous) + hashes
    return ngrams


class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words, as a binary array.
        codes: The vocabulary index of each word.
        offsets: The index of each text's first word, followed by the total word count.
        starts, ends: Each word's byte range in ``data``, the concatenated texts.
    """

    def __init__(self, texts: pa.Array, lower: bool, plain: bool = False) -> None:
        """Tokenize on whitespace. ``lower`` lowercases A-Z only; ``plain`` adds punctuation splits."""
        self.data, self.text_offsets = flat_bytes(texts)
        in_word = ~byte_mask(self.data, _ASCII_NON_ALNUM if plain else WHITE_SPACE)
        if plain:
            # In UTF-8, Latin-1 symbols have lead byte C2; typographic marks and symbols have E2.
            for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
                in_word[
                    np.flatnonzero(self.data == lead_byte)[:, None] + np.arange(length)
                ] = False
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

        word_bytes = self.data[in_word]
        if lower:
            word_bytes |= (word_bytes - np.uint8(ord("A")) < 26).view(
                np.uint8
            ) * np.uint8(32)
        encoded = binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash of each word."""
        return hash_values(self.vocabulary)[self.codes]

    def spans(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Convert inclusive word ranges to text indices and start and end code point offsets."""
        text_indices = np.searchsorted(self.offsets, first, side="right") - 1
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            position - np.searchsorted(continuations, position)
            for position in (
                self.text_offsets[text_indices],
                self.starts[first],
                self.ends[last],
            )
        )
        return text_indices, start - text_start, end - text_start


def build_struct_lists(
    rows: int, parent_indices: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into ``rows`` lists by ``parent_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets, structs)
