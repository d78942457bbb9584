"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import ctypes
import json
import os
import sys
from collections.abc import Iterator
from itertools import pairwise
from threading import Timer
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from blotter.llm.batches import (
    byte_mask,
    as_list,
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    mix64,
)

_BREAKS, _STOPS = b" \n", b'.,;:!?"#$%&()*'

# Matches words that a byte-level pre-tokenizer never splits, regardless of its Unicode version.
_PLAIN_WORD_PATTERN = (
    "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+$"
)

# Maps each byte to the character that represents it in a byte-level vocabulary.
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[[*range(33), *range(127, 161), 173]] = 256 + np.arange(68)

# Cache slot widths. Most words are short and would waste half of a wide slot.
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 16, 32

_WORDS_PER_CALL, _WORDS_PER_RUN = 1024, 32

_WORKER_MODULE = "_blotter_worker_encoder"

# Longer than a worker's idle time between two tasks of the same stage.
_IDLE_SECONDS = 5


class _WordCache:
    """Direct-mapped cache of token ids for words shorter than ``width`` bytes."""

    def __init__(self, num_slots: int, width: int, dtype: np.dtype) -> None:
        self.width = width
        self._words = np.zeros((num_slots, width // 8), np.uint64)
        self._ids = np.zeros((num_slots, width // 2), dtype)
        self._counts = np.zeros(num_slots, np.uint8)
        self._places = np.arange(width // 2, dtype=np.uint8)
        # Pad words with 0xFF, which never occurs in UTF-8.
        self._filling = np.triu(np.full((width + 1, width), 0xFF, np.uint8))
        self._factors = mix64(
            np.arange(1, 1 + width // 8, dtype=np.uint64)
        ) | np.uint64(1)

    def find(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each word's slot, its key, whether it fits and whether it is a cache hit."""
        data, offsets = flat_bytes(words)
        lengths = np.minimum(np.diff(offsets), self.width)
        windows = sliding_window_view(np.pad(data, (0, self.width)), self.width)
        keys = (windows[offsets[:-1]] | self._filling.take(lengths, axis=0)).view(
            np.uint64
        )
        slots = (mix64(keys @ self._factors) % len(self._words)).astype(np.int64)
        fits = lengths < self.width
        return (
            slots,
            keys,
            fits,
            fits & (self._words.take(slots, axis=0) == keys).all(axis=1),
        )

    def recall(self, slots: np.ndarray) -> pa.Array:
        """Return the packed token ids cached in the given slots."""
        counts = self._counts[slots]
        is_used = self._places < counts[:, None]
        return binary_array(
            self._ids.take(slots, axis=0)[is_used], lengths_to_offsets(counts)
        )

    def remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.Array) -> None:
        """Cache the words whose token ids fit. On a slot collision, only the first is considered."""
        data, offsets = flat_bytes(ids)
        offsets //= self._ids.itemsize
        counts = np.diff(offsets)
        selected = np.unique(slots, return_index=True)[1]
        selected = selected[counts[selected] <= len(self._places)]
        self._words[slots[selected]] = keys[selected]
        self._counts[slots[selected]] = counts[selected]
        id_indices = offsets[selected, None] + self._places
        self._ids[slots[selected]] = data.view(self._ids.dtype).take(
            id_indices, mode="clip"
        )


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each distinct word is encoded only once per batch. Other tokenizers encode whole texts.

    Words are cached across batches in fixed-size tables. A new word evicts only the entry in its
    own slot, so frequent words stay cached regardless of how many rare words are seen.

    Attributes:
        dtype: The narrowest little-endian type that holds every token id.
    """

    def __init__(self, definition: str, remembered_words: int = 1_500_000) -> None:
        # Disable parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # Byte-level tokens use one character per byte; added tokens are plain text.
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._widths[token_id] = len(token.content.encode())
        self.dtype = np.dtype("<u2" if len(self._widths) <= 1 << 16 else "<u4")

        config = json.loads(definition)
        self._by_word = _splits_at_spaces(config)
        if self._by_word:
            # Few words reach the model twice, so its built-in cache would only waste memory.
            self._tokenizer.model._resize_cache(0)
            self._merger = _build_merges_only_tokenizer(
                config, separator_id=len(self._widths)
            )
            num_long_slots = 1 + remembered_words // 5
            self._short = _WordCache(
                max(remembered_words - num_long_slots, 1), _SHORT_WORD_BYTES, self.dtype
            )
            self._long = _WordCache(num_long_slots, _LONG_WORD_BYTES, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                as_list(texts.cast(pa.string())), add_special_tokens=False
            )
            ids_per_text = [
                np.array(encoding.ids, self.dtype) for encoding in encodings
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )

        data, text_offsets = flat_bytes(texts)
        is_boundary = _guaranteed_token_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.dtype.itemsize
        )
        return ids.view(self.dtype), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each of the given distinct words."""
        is_short = pc.binary_length(words).to_numpy() < self._short.width
        cache_groups = (self._short, np.flatnonzero(is_short)), (
            self._long,
            np.flatnonzero(~is_short),
        )
        chunks = [
            (word_indices[chunk_indices], ids)
            for cache, word_indices in cache_groups
            for chunk_indices, ids in self._recall_or_encode(
                cache, words.take(word_indices)
            )
        ]
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([indices for indices, _ in chunks])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([ids for _, ids in chunks]).take(inverse_order)

    def _recall_or_encode(
        self, cache: _WordCache, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield chunks of word indices and packed token ids: cache hits first, then misses."""
        slots, keys, fits, is_hit = cache.find(words)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        yield hits, cache.recall(slots[hits])

        is_plain = np.zeros(len(misses), bool)
        if self._merger is not None:
            is_plain[:] = pc.match_substring_regex(
                words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
            )
        strategies = (misses[is_plain], self._encode_plain_words), (
            misses[~is_plain],
            self._encode_words,
        )
        for word_indices, encode in strategies:
            for start in range(0, len(word_indices), _WORDS_PER_CALL):
                chunk_indices = word_indices[start : start + _WORDS_PER_CALL]
                ids = encode(words.take(chunk_indices))
                cacheable = fits[chunk_indices]
                cache.remember(
                    slots[chunk_indices[cacheable]],
                    keys[chunk_indices[cacheable]],
                    ids.filter(cacheable),
                )
                yield chunk_indices, ids

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words, skipping pre-tokenization, which costs as much as the BPE merges."""
        data, offsets = flat_bytes(words)
        byte_level_text = (
            np.insert(_BYTE_TO_UNICODE[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::_WORDS_PER_RUN]
        runs = [byte_level_text[start:end] for start, end in pairwise([*starts, None])]
        [encoding] = self._merger.encode_batch_fast(
            [runs], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        is_separator = ids == len(self._widths)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return binary_array(ids[~is_separator].astype(self.dtype), np.append(0, ends))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words in one call, then split the ids by word using token byte lengths."""
        data, word_offsets = flat_bytes(words)
        runs = binary_array(
            data, word_offsets[~_guaranteed_token_boundaries(data)[word_offsets]]
        )
        [encoding] = self._tokenizer.encode_batch_fast(
            [as_list(runs.cast(pa.string()))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, self.dtype)
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), word_offsets)
        )


def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, whose word cache persists across a Python worker's tasks.

    Each task gets its own copy of this module, so the encoder is stored in a dynamically created
    module instead.
    """
    worker = sys.modules.setdefault(_WORKER_MODULE, ModuleType(_WORKER_MODULE))
    _cancel_release(worker)
    if getattr(worker, "definition", None) != definition:
        worker.encoder, worker.definition = Encoder(definition), definition
        # Parsing the definition leaves behind as much freed heap memory as the tokenizers use.
        _trim_heap()
    return worker.encoder


def release_encoder_when_idle() -> None:
    """Release the process-wide encoder after an idle timeout, unless it is requested again.

    A task cannot tell whether it is the last on its worker, and later workloads need the memory.
    """
    if (worker := sys.modules.get(_WORKER_MODULE)) is not None:
        _cancel_release(worker)
        worker.release = Timer(_IDLE_SECONDS, _release_encoder, [worker])
        worker.release.daemon = True
        worker.release.start()


def _cancel_release(worker: ModuleType) -> None:
    if hasattr(worker, "release"):
        worker.release.cancel()
        worker.release.join()


def _release_encoder(worker: ModuleType) -> None:
    worker.encoder = worker.definition = None
    _trim_heap()


def _trim_heap() -> None:
    """Return freed memory to the OS, since glibc retains a tokenizer's many small allocations."""
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def _guaranteed_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where a token ends in any context.

    A boundary is guaranteed at a space or newline after a visible character, between such a newline
    and an ASCII letter, and at ``_STOPS`` punctuation after a Latin-1 letter. In UTF-8, non-ASCII
    whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3. Sequences
    starting with C3 are letters, except for C3 97 and C3 B7.
    """
    is_line_break = data == ord("\n")
    is_boundary = np.append(is_line_break | (data == ord(" ")), False)
    is_boundary[0] = False
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_boundary[:-2] & is_line_break[:-1] & is_letter[1:]
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_boundary[1:-1] |= byte_mask(data[1:], _STOPS) & is_letter[:-1]
    return is_boundary


def _build_merges_only_tokenizer(
    definition: dict, separator_id: int
) -> Tokenizer | None:
    """Build a model-only tokenizer for byte-level words separated by a non-merging space token.

    Returns None if the token ids of a plain word may depend on more than the BPE merges.
    """
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    if model.get("ignore_merges") or any(
        token["content"].isalpha() for token in added_tokens
    ):
        return None
    model = {**model, "vocab": {**model["vocab"], " ": separator_id}}
    tokenizer = Tokenizer.from_str(json.dumps({"model": model}))
    tokenizer.model._resize_cache(0)
    return tokenizer


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition.get("normalizer") is None
        and "merges" in definition["model"]
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and not any(
            set(_BREAKS + _STOPS) & set(token["content"].encode())
            or token["lstrip"]
            or token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )
