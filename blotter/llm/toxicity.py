"""Toxic span detection and document scoring with a conditional random field (CRF).

Training uses a bounded sample of labeled documents. Document labels are propagated to words, the
CRF is trained on those word tags, and logistic calibration maps a text's marginals to a probability.
The marginals are squared and summed, so a high-confidence word counts as one while thousands of
low-probability words contribute almost nothing. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from blotter.llm.batches import (
    TokenizedTexts,
    build_struct_lists,
    segment_sums,
    select_texts,
)
from blotter.llm.crf import Tagger, fit_tagger
from blotter.llm.cues import with_word_tags
from blotter.llm.learning import bounded_sample, fit_logistic, sigmoid
from blotter.operators.joins import broadcast_if_small
from blotter.workspace import checkpoint

_TASK_BYTES = 8 * 1024 * 1024

# Under the prior, a single high-confidence toxic word pushes a document's score above 0.5.
_PRIOR_CALIBRATION_WEIGHTS = np.array([-3.0, 6.0, 0.0])

_SCORE_SCHEMA = """doc_id long, score double, n_words long, toxic_words double,
    spans array<struct<start long, end long, probability double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic word tagger and the calibration weights that map its marginals to a document score."""

    tagger: Tagger
    curve: np.ndarray

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each document's toxicity using only its text.

        A null or empty text has no spans and a low score. Identical texts get the same score,
        duplicate rows each get a result, and rows with a null id are dropped.

        Returns:
            A DataFrame with ``doc_id``; ``score``, from 0 to 1; ``n_words``; ``toxic_words``, the
            sum of squared marginals; and ``spans``, the runs of words with a marginal above 0.5,
            each with ``start`` and exclusive ``end`` in code points and the mean ``probability``
            of its words.
        """
        return select_texts(documents, id_col, text_col).mapInArrow(
            self._score, _SCORE_SCHEMA
        )

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, marginals in self.tagger.marginals(batches):
            n_words = np.diff(words.offsets)
            toxic_words = segment_sums(marginals**2, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(
                        _calibration_features(n_words, toxic_words) @ self.curve
                    ).round(12),
                    "n_words": n_words,
                    "toxic_words": toxic_words,
                    "spans": _extract_toxic_spans(words, marginals),
                }
            )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_sample_bytes: int = 48 * 1024 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents that ``labels`` marks as 1 (toxic) or 0 (clean).

    Null labels are ignored. Texts are deduplicated, and a text is toxic if any of its labels is
    toxic. With no toxic examples, the model flags nothing as toxic.

    Args:
        max_sample_bytes: Maximum amount of labeled text to train on. Above this limit, whole
            documents are sampled at random.
    """
    texts = select_texts(documents, id_col, text_col)
    is_toxic = bool_or(labels[label_col].cast("int") == 1).alias("toxic")
    labels = labels.groupBy(labels[id_col].cast("long").alias("doc_id")).agg(is_toxic)
    doc_sizes = texts.selectExpr("doc_id", "length(text) + 64 AS size").join(
        labels, "doc_id"
    )
    doc_sizes = checkpoint(
        doc_sizes.filter(f"toxic IS NOT NULL AND size <= {max_sample_bytes}")
    )
    sampled_ids = bounded_sample(doc_sizes, ["doc_id"], col("size"), max_sample_bytes)
    [(sample_bytes,)] = sampled_ids.selectExpr("coalesce(sum(size), 0)").collect()
    num_partitions = 1 + sample_bytes // _TASK_BYTES
    sample = checkpoint(
        texts.join(broadcast_if_small(sampled_ids.drop("size").distinct()), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), bool_or("toxic").alias("toxic"))
        .repartition(num_partitions, "doc_id")
    )

    tagger = fit_tagger(with_word_tags(sample), num_partitions)
    scored = (
        ToxicityModel(tagger, _PRIOR_CALIBRATION_WEIGHTS)
        .score(sample)
        .join(sample.drop("text"), "doc_id")
    )
    n_words, toxic_words, is_toxic = (
        column.to_numpy()
        for column in scored.select("n_words", "toxic_words", "toxic").toArrow()
    )
    return ToxicityModel(
        tagger,
        fit_logistic(
            _calibration_features(n_words, toxic_words),
            is_toxic,
            _PRIOR_CALIBRATION_WEIGHTS,
        ),
    )


def _calibration_features(n_words: np.ndarray, toxic_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length is included because long texts have more false positives."""
    log_length = np.log1p(n_words / 10_000)
    return np.column_stack([np.ones(len(n_words)), np.log1p(toxic_words), log_length])


def _extract_toxic_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | np.isin(
        toxic_indices, words.offsets
    )
    bounds = np.append(np.flatnonzero(is_span_start), len(toxic_indices))
    text_indices, start, end = words.spans(
        toxic_indices[bounds[:-1]], toxic_indices[bounds[1:] - 1]
    )
    probability = segment_sums(marginals[toxic_indices], bounds) / np.diff(bounds)
    return build_struct_lists(
        len(words.offsets) - 1,
        text_indices,
        start=start,
        end=end,
        probability=probability,
    )
