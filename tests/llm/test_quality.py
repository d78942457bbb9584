"""Test exact text statistics, outlier-robust estimates and per-peer-group quality filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from blotter.llm.jobs import document_quality, read_corpus_table
from blotter.llm.outliers import mahalanobis, robust_estimates
from blotter.llm.quality import quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_prose, split_words

_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {i + k for i, t in enumerate(trigrams) if counts[t] > 1 for k in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def test_small_corpus_has_exact_statistics_and_uses_only_base_rules(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\n\n\na b c\n \n \na b c\r\nA B C <#>",
        "a a a",
        "a a a a",
    ]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [" ".join(unique_words[:45] + unique_words[:count]) for count in (15, 16)]
    corpus = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] * 2
    actual = quality_verdicts(make_df(spark, corpus, _SCHEMA)).collect()
    expected = [
        (doc_id, *compute_expected_statistics(text)) for doc_id, text, *_ in corpus
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row.kept != row.base_failed and row.distance is None for row in actual)


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(9)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0.25]])
    vectors = []
    for group in (1, 2):
        samples = rng.multivariate_normal([10 * group, 0, 1], covariance, 4500)
        samples[:1500] = rng.normal([10 * group + 6, -4, 1], 0.3, (1500, 3))
        vectors += [(group, len(samples), vector) for vector in samples.tolist()]
    vectors = make_df(
        spark, vectors, "group long, group_size long, vector array<double>"
    )
    estimates_df = robust_estimates(vectors, [0.01] * 3, support=0.6)
    for group, center, whitening in estimates_df.collect():
        whitening = np.reshape(whitening, (3, 3))
        assert center == pytest.approx([10 * group, 0, 1], abs=0.15)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, 0.15, 0.05
        )

    row = (
        vectors.join(estimates_df, "group")
        .withColumn("distance", mahalanobis(3))
        .first()
    )
    whitened = np.reshape(row.whitening, (3, 3)) @ np.subtract(row.vector, row.center)
    assert row.distance == pytest.approx(np.linalg.norm(whitened))


def test_outliers_are_detected_within_peer_group(spark):
    rng = random.Random(10)
    texts = [generate_prose(rng, rng.randint(60, 400)) for _ in range(250)]
    accepted = [(text, "en", "news") for text in texts[:100]]
    accepted += [(text.upper(), "en", "telegrams") for text in texts[100:190]]
    accepted += [(text, "en", None) for text in texts[190:240]] + [
        (texts[240], None, "rare")
    ]
    # Deliberately corrupted texts. One is duplicated until it is the majority of its peer group.
    rejected = [(texts[241].upper(), "en", "news")] * 300 + [
        (texts[242], "en", "telegrams")
    ]
    rejected += [(texts[243].replace(" ", " | "), "en", None)]
    rejected += [(texts[244].replace(" ", "### "), None, "rare")]
    corpus = [(doc_id, *row) for doc_id, row in enumerate(accepted + rejected)]
    accepted_df = quality_verdicts(make_df(spark, corpus, _SCHEMA)).where("kept")
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(
        range(len(accepted))
    )


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir).where("NOT base_failed")
    labelled_pdf = quality_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    pass_rate = labelled_pdf.groupby("quality")["kept"].mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05
