"""Detect PII with weak supervision (Ratner et al., "Data programming", 2016).

1. A single pass over the texts materializes each candidate span with its features and the votes of
   the labeling functions (labelers).
2. Vote patterns are counted across the corpus, and expectation-maximization estimates each
   labeler's accuracy from their agreement. Each PII kind has its own label model, so a large number
   of false positives of one kind cannot skew the accuracy estimates for another.
3. Each candidate's posterior is used as a soft label to train a logistic classifier. It uses the
   span's shape and neighboring words as well as the votes, and makes the final decision on all
   spans except base spans, which are always kept.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    printf,
    struct,
    substr,
    transform,
    when,
)

from blotter.llm.batches import as_list, build_struct_lists, slice_batches, select_texts
from blotter.llm.learning import Adagrad, bounded_sample, sigmoid
from blotter.llm.pii_rules import (
    CONTEXT_CHARACTERS,
    PII_RULES,
    LABELERS,
    candidates,
    labeler_votes,
)
from blotter.workspace import materialize

BASE_KINDS = ("email", "ip", "card", "phone")

_NUM_HASHED_FEATURES = 2**18
_FEATURES_PER_SPAN = len(LABELERS) + 5
_SPAN_ARROW_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "base": pa.bool_(),
}
_CANDIDATE_TYPE = pa.struct(
    _SPAN_ARROW_FIELDS
    | {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)
_SPAN_DDL_FIELDS = "kind string, start long, end long, base boolean"

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the PII class prior (``share``)."""

    accuracies: np.ndarray
    share: float

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a span is PII for each row of votes."""
        weights = np.log(self.accuracies / (1 - self.accuracies))
        return sigmoid(patterns @ weights + np.log(self.share / (1 - self.share)))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, sure: np.ndarray
) -> LabelModel:
    """Estimate labeler accuracies from vote patterns and their counts by expectation-maximization.

    ``sure`` is a mask of known positives and may be all false. Accuracies are clipped to at least
    0.5, which rules out the symmetric solution with flipped labels.
    """
    model = LabelModel(np.full(patterns.shape[1], _PRIOR_ACCURACY), 0.5)
    delta = 1.0
    while delta > 1e-7:
        positives = counts * np.where(sure, 1, model.posterior(patterns))
        correct_votes = positives @ (patterns > 0) + (counts - positives) @ (
            patterns < 0
        )
        total_votes = counts @ (patterns != 0) + _PRIOR_VOTES
        accuracies = np.maximum(
            (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / total_votes, 0.5
        )
        class_prior = (positives.sum() + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        delta = np.abs(accuracies - model.accuracies).max() + abs(
            class_prior - model.share
        )
        model = LabelModel(accuracies, class_prior)
    return model


def personal_spans(
    documents: DataFrame,
    threshold: float = 0.5,
    max_training_spans: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each document, sorted by start, then kind order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``base`` flag and
    the classifier's ``probability``. Base spans of different kinds may overlap; other spans never
    overlap any span. Null or empty texts have no spans, duplicate rows each get a result, and rows
    with a null id are dropped.

    Args:
        threshold: Probability that a non-base span must exceed to be kept.
        max_training_spans: Maximum number of candidates used to train the classifier. Labeler
            accuracies are always estimated from all candidates.
    """
    fields = f"{_SPAN_DDL_FIELDS}, votes array<byte>, features array<int>"
    candidate_spans = select_texts(documents, id_col, text_col).mapInArrow(
        _extract_candidates, f"doc_id long, spans array<struct<{fields}>>"
    )
    candidate_spans = materialize(candidate_spans, "candidate-spans")
    weights = _fit_classifier(
        candidate_spans.select("doc_id", inline("spans")), max_training_spans
    )

    def classify_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].flatten()
            logits = weights[
                _lists_to_matrix(spans.field("features"), _FEATURES_PER_SPAN)
            ].sum(axis=1, dtype=float)
            probability = sigmoid(logits)
            is_pii = spans.field("base").to_numpy(zero_copy_only=False) | (
                probability > threshold
            )
            row_idx = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())[
                is_pii
            ]
            span_fields = {
                name: spans.field(name).filter(is_pii) for name in _SPAN_ARROW_FIELDS
            }
            spans = build_struct_lists(
                len(batch), row_idx, **span_fields, probability=probability[is_pii]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    fields = f"{_SPAN_DDL_FIELDS}, probability double"
    return candidate_spans.mapInArrow(
        classify_spans, f"doc_id long, spans array<struct<{fields}>>"
    )


def listed(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = text.substr(acc.end + 1, span.start - acc.end)
        segment = when(
            span.start >= acc.end, printf(lit("%s<%S>"), preceding_text, span.kind)
        )
        redacted = concat_ws("", acc.text, segment)
        return struct(redacted.alias("text"), greatest(acc.end, span.end).alias("end"))

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc.text, substr(text, acc.end + 1)),
    )


def _fit_classifier(spans: DataFrame, max_spans: int, epochs: int = 30) -> np.ndarray:
    """Train the logistic classifier on soft labels and return the hashed feature weights.

    Each kind has at most ``3 ** len(LABELERS)`` vote patterns, so their counts are safe to collect.
    """
    pattern_counts = spans.groupBy("kind", "votes", "base").count().toArrow()
    key_cols = ["doc_id", "kind", "start"]
    sample = bounded_sample(spans, key_cols, lit(1), max_spans).withColumn(
        "lot", F.hash(*key_cols)
    )
    sample = sample.select("kind", "votes", "features", "lot").toArrow().sort_by("lot")

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return _lists_to_matrix(table["votes"].combine_chunks(), len(LABELERS))

    labels = np.zeros(len(sample))
    for kind in PII_RULES:
        kind_counts = pattern_counts.filter(pc.equal(pattern_counts["kind"], kind))
        label_model = fit_label_model(
            to_vote_matrix(kind_counts),
            kind_counts["count"].to_numpy(),
            kind_counts["base"].to_numpy(),
        )
        kind_mask = pc.equal(sample["kind"], kind).to_numpy()
        labels[kind_mask] = label_model.posterior(to_vote_matrix(sample)[kind_mask])
    features = _lists_to_matrix(sample["features"].combine_chunks(), _FEATURES_PER_SPAN)

    model = Adagrad(_NUM_HASHED_FEATURES, rate=0.5)
    for start in list(range(0, len(labels), 512)) * epochs:
        minibatch = features[start : start + 512]
        model.step(
            minibatch,
            labels[start : start + 512] - sigmoid(model.weights[minibatch].sum(axis=1)),
        )
    return model.weights


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = as_list(batch["text"].cast(pa.string()))
        spans = [
            [_featurize_span(text, *candidate) for candidate in candidates(text)]
            for text in texts
        ]
        spans = pa.array(spans, pa.list_(_CANDIDATE_TYPE))
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _featurize_span(text: str, kind: str, start: int, end: int, is_base: bool) -> tuple:
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    span = text[start:end]
    after = text[end : end + CONTEXT_CHARACTERS]
    votes = labeler_votes(kind, before, span, after)
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", span)))
    features = [
        *(f"{labeler} {vote}" for labeler, vote in zip(LABELERS, votes)),
        f"{kind} voted {votes}",
        kind,
        f"{kind} like {shape}",
        f"after {before.lower().split()[-1:]}",
        f"before {after.lower().split()[:1]}",
    ]
    return (
        kind,
        start,
        end,
        is_base,
        votes,
        [zlib.crc32(name.encode()) % _NUM_HASHED_FEATURES for name in features],
    )


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
