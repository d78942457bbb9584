"""Test that n-gram scores match a dict-based reference and form a probability distribution."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from blotter.llm.batches import group_hashes, expand_group_values
from blotter.llm.jobs import trigram_scores
from blotter.llm.language_model import language_model_scores, fit_mixture_weights
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [" start", " start", *split_words(text, lower=True), " end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def count_ngrams(texts: list) -> Counter:
    """Count n-grams and their contexts. Context keys have None in place of the last token."""
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_token_estimates(text: str | None, counts: Counter, vocab_size: int):
    for token_ngrams in extract_ngrams(text):
        context_counts = [counts[(*ngram[:-1], None)] for ngram in token_ngrams]
        estimates = [
            counts[ngram] / max(count, 1)
            for ngram, count in zip(token_ngrams, context_counts)
        ]
        yield tuple(count.bit_length() for count in context_counts[1:]), [
            1 / (vocab_size + 1),
            *estimates,
        ]


@pytest.fixture(scope="module")
def texts():
    """Return edge-case texts plus Markov chain samples where each word has a few successors."""
    rng, generated = random.Random(8), []
    for _ in range(150):
        word = 0
        steps = range(rng.randint(1, 60))
        generated.append(
            " ".join(f"W{(word := (3 * word + rng.randrange(4)) % 41)}" for _ in steps)
        )
    return EDGE_CASE_TEXTS + generated


@pytest.mark.parametrize("leave_self_out", [False, True])
def test_scores_match_reference_model(spark, texts, leave_self_out):
    corpus = [*enumerate(texts), (21, texts[21])]
    train_texts = [text for doc_id, text in corpus if doc_id % 4]
    counts = count_ngrams(train_texts)
    total_tokens = counts[(None,)]
    vocab_size = sum(len(ngram) == 1 for ngram in counts) - 1
    held_out = defaultdict(list)
    for text in train_texts:
        for bucket, estimates in reference_token_estimates(
            text, counts - count_ngrams([text]), vocab_size
        ):
            held_out[bucket].append(estimates)

    weights = {}
    actual = language_model_scores(
        fail_first_task_attempt(documents(spark, corpus)),
        expr("doc_id % 4 = 0"),
        3,
        leave_self_out,
        3000,
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        doc_id for doc_id, _ in corpus
    )
    for row in actual:
        text, expected_score = texts[row.doc_id], 0
        scoring_counts = counts - count_ngrams(
            [text] if leave_self_out and row.doc_id % 4 else []
        )
        for bucket, estimates in reference_token_estimates(
            text, scoring_counts, vocab_size
        ):
            if bucket not in weights:
                bucket_estimates = np.reshape(held_out[bucket], (-1, 4))
                component_mask = np.array([1, 1, *bucket]) > 0
                weights[bucket] = fit_mixture_weights(
                    bucket_estimates, np.ones(len(bucket_estimates)), component_mask
                )
            expected_score += math.log10(weights[bucket] @ estimates)
        unigram_counts = [
            counts[token_ngrams[0]] for token_ngrams in extract_ngrams(text)
        ]
        expected_base = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        assert row[1:5] == (
            row.doc_id % 4 == 0,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            total_tokens,
        )
        assert row.base_score == pytest.approx(expected_base, rel=1e-12)
        assert row.score == pytest.approx(expected_score, rel=0.03, abs=0.2)


def test_text_probabilities_sum_to_one(spark):
    train_rows = [
        (-i, text) for i, text in enumerate([""] * 300 + ["a"] * 90 + ["a a"], 1)
    ]
    held_out_rows = [
        (n, " ".join(bin(n)[3:]).replace("0", "a")) for n in range(1, 2**13)
    ]
    scores = language_model_scores(
        documents(spark, train_rows + held_out_rows), col("doc_id") > 0
    )
    [(total_probability,)] = (
        scores.where("held_out").selectExpr("sum(pow(10, score))").collect()
    )
    assert 0.999 < total_probability <= 1


def test_group_hashes_distinguishes_low_order_bits():
    hashes = np.array([2**63 + 2, 2**63 + 1, 5, 2**63 + 2, 2**63], np.uint64)
    order, bounds = group_hashes(hashes)
    assert hashes[order].tolist() == sorted(hashes.tolist())
    assert expand_group_values(np.diff(bounds), order, bounds).tolist() == [
        2,
        1,
        1,
        2,
        1,
    ]


def test_expectation_maximization_recovers_known_weights():
    components = np.array([[0.7, 0.1, 0.2], [0.2, 0.8, 0.1], [0.1, 0.1, 0.7]])
    counts = 1e7 * components @ [0.5, 0.3, 0.2]
    assert fit_mixture_weights(components, counts, np.ones(3)) == pytest.approx(
        [0.5, 0.3, 0.2], 1e-3
    )


def test_scores_are_zero_without_training_documents(spark):
    scores = language_model_scores(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), lit(True), order=2
    )
    assert {row[3:] for row in scores.collect()} == {(0, 0, 0.0, 0.0)}


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, sample_dir):
    scores = trigram_scores(spark, sample_dir).where("held_out").toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()
