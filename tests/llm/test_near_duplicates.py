"""Test near-duplicate clusters against a brute-force reference, including in dense LSH regions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm.forest import LshForest, leaf_depths
from blotter.llm.jobs import near_copies
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.shingles import SimilarityConfig, confirmed
from tests.compare import assert_same_rows, run_duckdb_query, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words


def brute_force_near_duplicates(
    corpus: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    clusters = {}
    for doc_id, text in dict(corpus).items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size, 0) + bool(words))
        shingle_sets[doc_id] = shingles = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        clusters[doc_id] = {doc_id}
        for other_id, overlap in Counter(
            n for shingle in shingles for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n, _ in corpus
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build dense near-threshold clusters, an edit chain, a shared passage and boundary cases."""
    rng = random.Random(6)
    base, omitted_base, passage, chain_words = (
        generate_words(rng, 120) for _ in range(4)
    )
    texts = [base] * 30 + [
        replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(200)
    ]
    texts += [replace_random_words(rng, omitted_base, 2) for _ in range(80)]
    texts += [passage + generate_words(rng, rng.randint(8, 90)) for _ in range(120)]
    texts += [
        chain_words := replace_random_words(rng, chain_words, 2) for _ in range(60)
    ]
    for prefix, num_shingles, shingle_size, overlap in (
        ("p", 20, 3, 17),
        ("q", 20, 3, 16),
        ("r", 20, 5, 16),
    ):
        words = [f"{prefix}{i}" for i in range(num_shingles + shingle_size - 1)]
        texts += [words, words[: overlap + shingle_size - 1]]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "words two",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    records = [(i - 100, text) for i, text in enumerate(texts)]
    return records + records[:3]


def test_default_settings_match_brute_force(spark, corpus):
    assert_same_rows(
        rows(near_duplicates(documents(spark, corpus))),
        brute_force_near_duplicates(corpus, 5, 80),
    )


def test_duplicate_rows_are_compared_only_once(spark, monkeypatch):
    words = generate_words(random.Random(7), 200)
    corpus = [(1, " ".join(words)), (2, " ".join(words[:-1]))] * 300
    pair_counts = []

    def confirmed_spy(*args):
        pairs_df = confirmed(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr("blotter.llm.near_duplicates.confirmed", confirmed_spy)
    row_counts = Counter(rows(near_duplicates(documents(spark, corpus))))
    assert row_counts == {(1, 196, 1, True): 300, (2, 195, 1, False): 300}
    assert pair_counts == [1]


def test_small_leaf_block_and_batch_sizes_match_brute_force(spark, configure, corpus):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    forest = LshForest(leaf_size=3, neighbours=1)
    result_df = near_duplicates(
        documents(spark, corpus), SimilarityConfig(3, 0.85), forest, 8000
    )
    assert_same_rows(rows(result_df), brute_force_near_duplicates(corpus, 3, 85))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    corpus = run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        rows(near_copies(spark, sample_dir)), brute_force_near_duplicates(corpus, 3, 85)
    )


def test_leaf_depths_are_minimal_for_leaf_size():
    rng = random.Random(7)
    labels = sorted(
        (int(rng.expovariate(0.7)), *(int(rng.random() < 0.2) for _ in range(10)))
        for _ in range(200)
    )
    prefix_counts = Counter(label[:depth] for label in labels for depth in range(1, 12))
    expected = [
        1 + sum(prefix_counts[label[:depth]] > 4 for depth in range(1, 12))
        for label in labels
    ]
    digits = np.array(labels)
    paths = digits[:, 1:] @ 64 ** np.arange(9, -1, -1)
    assert leaf_depths(digits[:, 0], paths, leaf_size=4).tolist() == expected


def test_signature_collision_rate_follows_jaccard_similarity(spark):
    texts = [
        " ".join(f"{n // 2}-{w + n % 2 * 10}" for w in range(90)) for n in range(600)
    ]
    signatures_df = LshForest().sign(
        documents(spark, enumerate(texts)), SimilarityConfig(1, 0.8)
    )
    regions = np.array(
        [
            [label.region for label in row.labels]
            for row in sorted(signatures_df.collect())
        ]
    )
    assert (regions[::2] == regions[1::2]).mean() == pytest.approx(0.8**5, abs=0.02)
