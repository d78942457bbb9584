"""Word shingle sets and exact Jaccard similarity checks.

Each set is a sorted array of distinct 64-bit hashes, serialized as raw bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.batches import (
    TokenizedTexts,
    as_list,
    ngram_hashes,
    run_bounds,
    slice_batches,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``threshold``) for near-duplicates.

    A text shorter than the shingle size has a single shingle containing all of its words.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1."
            )

    def holds(self, intersection_size, total_size):
        """Return whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold.

        Accepts scalars, arrays or columns. Uses integer arithmetic, so a pair exactly at the
        threshold passes.
        """
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )

    def sets_of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each text."""
        words = TokenizedTexts(texts, lower=True)
        ngrams = ngram_hashes(words.hashes(), words.offsets, self.words)
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            shingles = np.sort(
                ngrams[max(start, min(start + self.words, end) - 1) : end]
            )
            yield shingles[run_bounds(shingles)[:-1]]


def shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``doc_id`` and serialized ``shingles`` of each text."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            serialized_sets = [
                shingles.tobytes() for shingles in similarity.sets_of(batch["text"])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": serialized_sets}
            )

    return texts.mapInArrow(compute_shingles, "doc_id long, shingles binary")


def confirmed(
    pairs: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            intersection_sizes, total_sizes = np.zeros((2, len(batch)), np.int64)
            for i, (a, b) in enumerate(
                zip(as_list(batch["set_a"]), as_list(batch["set_b"]))
            ):
                merged = np.sort(np.frombuffer(a + b, np.uint64), kind="stable")
                intersection_sizes[i], total_sizes[i] = np.count_nonzero(
                    merged[1:] == merged[:-1]
                ), len(merged)
            yield batch.select(["a", "b"]).filter(
                similarity.holds(intersection_sizes, total_sizes)
            )

    pairs_with_sets = pairs.join(shingles.toDF("a", "set_a"), "a").join(
        shingles.toDF("b", "set_b"), "b"
    )
    return pairs_with_sets.mapInArrow(verify_pairs, "a long, b long")
