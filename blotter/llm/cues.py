"""Derive word-level labels from document-level labels (weak supervision).

A *cue* is a word, prefix or suffix that occurs in toxic documents and rarely in clean ones. Any
rare word in a toxic document also fits that description, so cues are selected greedily, and a
document is down-weighted for each selected cue that already explains its label.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide

from blotter.llm.batches import (
    search_sorted,
    offsets_to_parent_indices,
    run_bounds,
    slice_batches,
)
from blotter.llm.crf import tokenize_for_tagging, word_features

# The factor by which a cue is assumed to multiply the odds that its document is toxic, and the
# minimum log-likelihood ratio by which its occurrences must favour that hypothesis over chance.
# Each word is counted at most once per document.
_ODDS_RATIO, _LEAST_EVIDENCE = 72, 7.0

# Multiplier applied to a document's weight each time one of its cues is selected.
_DISCOUNT = 0.7


def with_word_tags(
    labelled_df: DataFrame,
    max_candidates: int = 50_000,
    max_occurrences: int = 1_000_000,
) -> DataFrame:
    """Derive per-word ``tags`` from rows of ``doc_id``, UTF-8 ``text`` and ``toxic``.

    A word is tagged if it matches a cue and its document is toxic. Cues are selected from the top
    ``max_candidates`` features, truncated to at most ``max_occurrences`` total occurrences in toxic
    documents because those occurrences are collected to the driver.
    """
    cues = _select_cues(
        labelled_df, *_candidate_features(labelled_df, max_candidates, max_occurrences)
    )

    def tag_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize_for_tagging(batch["text"])
            tags = search_sorted(cues, word_features(words.vocabulary))[0].any(axis=1)[
                words.codes
            ]
            tags &= batch["toxic"].to_numpy(zero_copy_only=False)[
                offsets_to_parent_indices(words.offsets)
            ]
            tags = pa.ListArray.from_arrays(words.offsets, tags)
            yield batch.select(["doc_id", "text"]).append_column("tags", tags)

    return labelled_df.mapInArrow(
        tag_words, "doc_id long, text binary, tags array<boolean>"
    )


def _candidate_features(
    labelled_df: DataFrame, max_candidates: int, max_occurrences: int
) -> tuple:
    """Return sorted features, their clean-occurrence penalties, and the gain per toxic occurrence."""
    class_sizes = (
        expr(f"sum(if({condition}, length(text), 0)) + 1")
        for condition in ("toxic", "NOT toxic")
    )
    prior_odds = labelled_df.select(try_divide(*class_sizes)).first()[0] or 1
    penalty = math.log((1 + _ODDS_RATIO * prior_odds) / (1 + prior_odds))
    gain = math.log(_ODDS_RATIO) - penalty
    candidates = (
        labelled_df.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", gain * col("toxic") - penalty * col("clean"))
        .filter(col("evidence") >= _LEAST_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(max_candidates)
        .toArrow()
    )
    candidates = candidates.filter(
        candidates["toxic"].to_numpy().cumsum() <= max_occurrences
    )
    order = np.argsort(features := candidates["feature"].to_numpy().view(np.uint64))
    return features[order], penalty * candidates["clean"].to_numpy()[order], gain


def _select_cues(
    labelled_df: DataFrame, features: np.ndarray, penalties: np.ndarray, gain: float
) -> np.ndarray:
    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vocab_features, word_codes, row_indices = _word_occurrences(batch)
            found, cue_indices = search_sorted(features, vocab_features[word_codes])
            matches = np.nonzero(found)[0]
            word_hashes = vocab_features[word_codes[matches], 0].view(np.int64)
            yield pa.record_batch(
                dict(
                    doc_id=batch["doc_id"].take(row_indices[matches]),
                    word=word_hashes,
                    cue=cue_indices,
                )
            )

    occurrences_df = labelled_df.filter("toxic").mapInArrow(
        find_occurrences, "doc_id long, word long, cue long"
    )
    doc_ids, word_hashes, cue_indices = (
        column.to_numpy() for column in occurrences_df.toArrow().columns
    )
    doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    doc_weights, selected = np.ones(len(doc_ids)), []
    while len(cue_indices):
        evidence = (
            gain * np.bincount(cue_indices, doc_weights[doc_indices], len(features))
            - penalties
        )
        best = evidence.round(6).argmax()
        if evidence[best] < _LEAST_EVIDENCE:
            break
        selected.append(best)
        doc_weights[doc_indices[cue_indices == best]] *= _DISCOUNT
        untagged = ~np.isin(word_hashes, word_hashes[cue_indices == best])
        doc_indices, word_hashes, cue_indices = (
            doc_indices[untagged],
            word_hashes[untagged],
            cue_indices[untagged],
        )
    return features[sorted(selected)]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        vocab_features, word_codes, row_indices = _word_occurrences(batch)
        unique_features, feature_indices = np.unique(
            vocab_features, return_inverse=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        yield pa.record_batch(
            {
                "feature": unique_features.view(np.int64),
                "toxic": np.bincount(
                    feature_indices[word_codes[is_toxic]].ravel(),
                    minlength=len(unique_features),
                ),
                "clean": np.bincount(
                    feature_indices[word_codes[~is_toxic]].ravel(),
                    minlength=len(unique_features),
                ),
            }
        )


def _word_occurrences(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's features and the distinct (word code, row index) pairs as two arrays."""
    words = tokenize_for_tagging(batch["text"])
    pairs = np.sort(
        words.codes.astype(np.int64) << 32 | offsets_to_parent_indices(words.offsets)
    )
    pairs = pairs[run_bounds(pairs)[:-1]]
    return word_features(words.vocabulary), pairs >> 32, pairs & 0xFFFFFFFF
