"""Test that packed sequences contain exactly the tokenizer's ids, with minimal padding."""

import os
import random
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from threading import Event
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from blotter.llm.jobs import packed_sequences, training_tokenizer_path
from blotter.llm.packing import (
    _split_into_pieces,
    first_fit,
    pack_documents,
    explode_pieces,
)
from blotter.llm.tokens import Encoder, shared_encoder
from tests.compare import rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

_FRAGMENTS = [
    *"   \n\n\t\r\x85\xa0 　\x1cabé字😀1.,!'s°",
    "'ll",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(_FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_symbols_accents_and_long_words_match_tokenizer_when_reencoded(both_encoders):
    # Synthetic random text.
    rng = random.Random(2)
    fragments = [*_FRAGMENTS, *'"#$%&()*×÷ßñÿɏЖ\0', "a" * 15, "qz" * 8, "\0" * 32]
    for _ in range(300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(8)
        ]
        for _ in range(2):
            assert_encodes_like(*both_encoders, texts + ["a" * n for n in (31, 32, 33)])


def test_added_token_is_matched_inside_word():
    tokenizer = Tokenizer.from_file(training_tokenizer_path())
    tokenizer.add_tokens(["blot"])
    assert_encodes_like(
        Encoder(tokenizer.to_str()), tokenizer, ["an unblotted blotter"]
    )


def test_tasks_on_same_worker_share_encoder():
    tokenizer_json = Path(training_tokenizer_path()).read_text()
    first, second = (
        cloudpickle.loads(cloudpickle.dumps(shared_encoder)) for _ in range(2)
    )
    assert first is not second
    assert first(tokenizer_json) is second(tokenizer_json)


def test_encoder_is_cached_between_tasks_and_released_after_last_task():
    tokenizer_json = Path(training_tokenizer_path()).read_text()
    released = Event()
    weakref.finalize(shared_encoder(tokenizer_json), released.set)
    batch = pa.record_batch({"doc_id": [1], "text": [b"a few words"]})
    first, second = (
        list(_split_into_pieces([batch], tokenizer_json, 1024, 0)) for _ in range(2)
    )
    assert not released.is_set()
    assert released.wait(15)
    assert first == second == list(_split_into_pieces([batch], tokenizer_json, 1024, 0))


def test_word_cache_uses_about_forty_bytes_per_entry():
    tokenizer_json = Path(training_tokenizer_path()).read_text()
    tracemalloc.start()
    try:
        encoder = Encoder(tokenizer_json, remembered_words=1_000_000)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 45 * 1_000_000
    words = [" " + "a" * length for length in range(40)]
    for texts in (words, words, words[:15], words[15:], [""]):
        assert_encodes_like(encoder, Tokenizer.from_str(tokenizer_json), texts)


def test_rare_words_do_not_evict_all_common_words_from_cache():
    encoder = Encoder(
        Path(training_tokenizer_path()).read_text(), remembered_words=2000
    )
    common_words = [b" c%d" % i for i in range(100)]
    encoder.encode(pa.array(common_words))
    for batch_index in range(40):
        rare_words = [b" r%d" % (100 * batch_index + i) for i in range(100)]
        with patch.object(encoder, "_encode_words", wraps=encoder._encode_words) as spy:
            encoder.encode(pa.array(common_words + rare_words))
        cache_misses = {
            word for call in spy.call_args_list for word in call.args[0].to_pylist()
        }
        assert (
            cache_misses >= set(rare_words)
            and len(cache_misses & set(common_words)) < 30
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_first_fit_matches_linear_scan(sizes):
    remaining, expected = [20] * len(sizes), []
    for size in sizes:
        expected.append(
            next(bin_index for bin_index, free in enumerate(remaining) if free >= size)
        )
        remaining[expected[-1]] -= size
    assert first_fit(sizes, 20) == expected


def test_documents_can_be_reconstructed_from_sequences(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_prose(rng, rng.randint(1, 90)) for _ in range(150)
    ]
    tokenizer = Tokenizer.from_file(training_tokenizer_path())
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts
    ]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)),
        training_tokenizer_path(),
        48,
        7,
        9,
        group_bytes=20_000,
    )

    parts, checksums = defaultdict(dict), set()
    for sequence in packed_df.collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        offset = 0
        for piece in sequence.pieces:
            assert (piece.offset, piece.doc_tokens) == (
                offset,
                len(expected[piece.doc_id]),
            )
            piece_ids = ids[offset : (offset := offset + piece.length)]
            parts[piece.doc_id][piece.start] = piece_ids.tolist()
            checksums.add((piece.doc_id, piece.start, zlib.crc32(piece_ids)))
        assert offset == sequence.n_tokens
        assert ids[offset:].tolist() == (
            [] if offset.bit_count() == 1 else [9] * (48 - offset)
        )
    assert [
        sum(map(parts[n].get, sorted(parts[n])), []) for n in range(len(texts))
    ] == expected
    assert (
        set(rows(explode_pieces(packed_df).select("doc_id", "start", "ids_crc32")))
        == checksums
    )


def test_tie_breaking_is_deterministic_across_partitioning_and_task_retries(spark):
    corpus_df = documents(spark, [(doc_id, "same length") for doc_id in range(200)])
    first, second = (
        sorted(
            rows(
                explode_pieces(
                    pack_documents(df, training_tokenizer_path(), group_bytes=2000)
                )
            )
        )
        for df in (corpus_df, fail_first_task_attempt(corpus_df.repartition(2)))
    )
    assert first == second


def test_duplicate_rows_are_distributed_across_groups(spark):
    corpus_df = documents(spark, [(5, "the same row")] * 600)
    pieces_df = explode_pieces(
        pack_documents(corpus_df, training_tokenizer_path(), group_bytes=2000)
    )
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces_df.collect())
    assert group_sizes.total() == 600
    assert max(group_sizes.values()) < 150


def test_sample_corpus_has_minimal_padding(spark, sample_dir):
    lengths = (
        packed_sequences(spark, sample_dir)
        .toPandas()
        .groupby("sequence_id")["length"]
        .sum()
    )
    assert lengths.max() == 1024
    assert lengths.mean() > 0.99 * 1024
