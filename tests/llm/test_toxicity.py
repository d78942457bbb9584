"""Test that CRF marginals are exact and the model detects injected words in unseen documents."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from blotter.llm.crf import forward_backward
from blotter.llm.jobs import read_corpus_table, toxicity_scores
from blotter.llm.learning import bounded_sample
from blotter.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_words

# Synthetic insults. The last is held out from training but shares a prefix with two of the others.
_INSULTS = ["grumbleth", "grumblox", "fnargh", "sklorp", "grumblast"]


@pytest.mark.parametrize("length", range(1, 9))
def test_marginals_match_brute_force_enumeration(length):
    logits, couplings = np.random.default_rng(length).normal(0, 3, (2, length))
    couplings[length // 2] = 0
    tags = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tags[:, 1:] * tags[:, :-1]
    weights = np.exp(tags @ logits + pairs @ couplings[1:])
    unary_marginals, pairwise_marginals = forward_backward(logits, couplings)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_long_chain_with_extreme_logits_does_not_overflow():
    logits = np.repeat([500.0, -500.0], 200_000)
    assert (
        forward_backward(logits, np.full(400_000, 8.0))[0].round() == (logits > 0)
    ).all()


@pytest.mark.parametrize("every", [5, 2], ids=["few_toxic", "half_toxic"])
def test_detects_injected_words_at_correct_offsets(spark, every):
    rng = random.Random(13)

    def make_text(insults: list[str]) -> str:
        words = generate_words(rng, rng.randint(30, 150))
        for insult in insults:
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    labels = [(doc_id, int(doc_id % every == 0)) for doc_id in range(400)]
    train_docs = [
        (n, make_text(rng.choices(_INSULTS[:-1], k=3 * label))) for n, label in labels
    ]
    labels += [(1, None), (0, 1), (None, 1), (999, 1)]
    model = fit_toxicity(
        documents(spark, train_docs), make_df(spark, labels, "doc_id long, toxic int")
    )

    toxic = [make_text(rng.choices(_INSULTS, k=3)) for _ in range(30)]
    clean = [make_text([]) for _ in range(30)] + EDGE_CASE_TEXTS
    unicode_text = "é😀 “FNARGH” the vé, grumblast; of sklorp!"
    scores = sorted(
        model.score(
            documents(spark, enumerate([unicode_text, *toxic, *clean]))
        ).collect()
    )
    assert [row.score >= 0.7 for row in scores] == [True] * 31 + [False] * len(clean)
    assert all(
        0 <= row.score <= 1 and bool(row.spans) == (row.score >= 0.7) for row in scores
    )
    assert [unicode_text[s.start : s.end] for s in scores[0].spans] == [
        "FNARGH",
        "grumblast",
        "sklorp",
    ]


def test_bounded_sample_does_not_exceed_budget(spark):
    df = spark.range(100_000)
    assert 900 < bounded_sample(df, ["id"], lit(3), 3000).count() <= 1000
    assert bounded_sample(df, ["id"], lit(1), 100_000).count() == 100_000


def test_classifies_held_out_sample_documents(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).where("held_out")
    labelled_pdf = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rate = labelled_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.6 and positive_rate[0] < 0.02
