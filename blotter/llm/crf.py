"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

A tag sequence's score is the sum of the feature weights of its inside words, plus a coupling weight
for each adjacent pair of inside words. With two tags, any transition matrix reduces to that weight.

Training uses parameter mixing (Mann et al., 2009): each task fits a model on its own partition, and
each weight is averaged across tasks, weighted by the evidence each task saw for its feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from blotter.llm.batches import (
    TokenizedTexts,
    flat_bytes,
    hash_values,
    lengths_to_offsets,
    mix64,
    slice_batches,
)
from blotter.llm.learning import Adagrad

_PREFIX_BYTES = (8, 7, 6, 5, 4)
_SUFFIX_BYTES = (6, 4)
_BATCH_WORDS = 4096

# Feature dropout rate in training, so the model generalizes to unseen words via shared affixes.
_DROPOUT = 0.4

# Weight vector layout: hashed features, bias, coupling, then a placeholder for dropped features.
_NUM_HASHED_FEATURES = 2**22
_BIAS, _COUPLING, _HIDDEN = range(_NUM_HASHED_FEATURES, _NUM_HASHED_FEATURES + 3)

# The prior log-odds that a word is inside a span, and the magnitude at which logits are clipped.
_PRIOR_LOGIT, _LARGEST_LOGIT = -9.0, 30.0


def tokenize_for_tagging(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, splitting on whitespace and punctuation."""
    return TokenizedTexts(texts, lower=True, plain=True)


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of hashes per word: the word, its prefixes, then its suffixes, longest first."""
    data, offsets = flat_bytes(vocabulary)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, 8), 8)
    prefixes = windows[offsets[:-1] + 8].view("<u8")
    suffixes = windows[offsets[1:]].view(">u8")
    features = [hash_values(vocabulary)]
    lengths = np.diff(offsets)
    for affixes, sizes in ((prefixes, _PREFIX_BYTES), (suffixes, _SUFFIX_BYTES)):
        for size in sizes:
            unused_bits = (64 - 8 * np.minimum(lengths, size)).astype(np.uint64)
            features.append(
                mix64(mix64(affixes.ravel() << unused_bits) + len(features))
            )
    return np.column_stack(features)


def forward_backward(
    logits: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal probability that each word, and each adjacent pair, is inside a span.

    ``couplings`` holds each word's transition weight from the previous word. A zero breaks the
    chain, so multiple texts can be processed in one call.
    """
    odds = np.exp(np.clip(logits, -_LARGEST_LOGIT, _LARGEST_LOGIT))
    transitions = np.exp(couplings)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds, ones, odds * transitions)
    backward = _solve_recurrence(
        odds[::-1], ones, (odds * np.roll(transitions, -1))[::-1]
    )[::-1]
    word_odds = forward * backward / odds
    pair_scores = transitions[1:] * forward[:-1] * backward[1:]
    return word_odds / (1 + word_odds), pair_scores / (
        1 + forward[:-1] + backward[1:] + pair_scores
    )


def _solve_recurrence(b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve ``r[i] = (b[i] + d[i] * r[i-1]) / (1 + c[i] * r[i-1])`` for all i, starting from 0.

    Two steps compose into one of the same form, so each vectorized pass halves the chain length.
    """
    values = b.copy()
    if len(b) > 1:
        (b0, c0, d0), (b1, c1, d1) = (b[:-1:2], c[:-1:2], d[:-1:2]), (
            b[1::2],
            c[1::2],
            d[1::2],
        )
        scale = 1 / (1 + c1 * b0)
        composed = (
            (b1 + d1 * b0) * scale,
            (c0 + c1 * d0) * scale,
            (b1 * c0 + d1 * d0) * scale,
        )
        values[1::2] = _solve_recurrence(*composed)
        previous = values[1:-1:2]
        values[2::2] = (b[2::2] + d[2::2] * previous) / (1 + c[2::2] * previous)
    return values


@dataclass(frozen=True)
class Tagger:
    """A trained CRF, stored as the indices (``places``) and ``values`` of its nonzero weights."""

    places: np.ndarray
    values: np.ndarray

    def marginals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each batch slice, its words, and each word's probability of being inside a span."""
        weights = np.zeros(_COUPLING + 1, np.float32)
        weights[self.places] = self.values
        for batch in slice_batches(batches):
            words = tokenize_for_tagging(batch["text"])
            logits = _PRIOR_LOGIT + weights[_places(words)].sum(axis=1, dtype=float)
            couplings = float(weights[_COUPLING]) * _has_previous_word(words)
            yield batch, words, forward_backward(logits[words.codes], couplings)[0]


def fit_tagger(labelled_df: DataFrame, num_partitions: int, epochs: int = 4) -> Tagger:
    """Train a tagger on rows of ``doc_id``, UTF-8 ``text`` and ``tags``.

    ``tags`` must have one entry per word from ``tokenize_for_tagging``. Each task holds its
    partition in memory, so choose ``num_partitions`` based on the total text size.
    """
    partitioned_df = labelled_df.repartition(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    weights_df = partitioned_df.mapInArrow(
        lambda batches: _fit_partition(batches, epochs),
        "place long, value float, seen float",
    )
    averaged = (
        weights_df.groupBy("place")
        .agg(expr("float(sum(value * seen) / sum(seen))"))
        .toArrow()
    )
    return Tagger(*(column.to_numpy() for column in averaged.columns))


def _fit_partition(
    batches: Iterator[pa.RecordBatch], epochs: int
) -> Iterator[pa.RecordBatch]:
    """Fit one partition by gradient ascent on the conditional log-likelihood.

    The gradient for each feature is its observed count minus its expected count.
    """
    minibatches = []
    for batch in slice_batches(batches):
        words = tokenize_for_tagging(batch["text"])
        if not np.array_equal(
            lengths_to_offsets(batch["tags"].value_lengths()), words.offsets
        ):
            raise ValueError("Every word needs exactly one tag.")
        tags = batch["tags"].flatten().to_numpy(zero_copy_only=False)
        weight_indices = _places(words)
        has_previous = _has_previous_word(words)
        for start in range(0, len(tags), _BATCH_WORDS):
            word_slice = slice(start, start + _BATCH_WORDS)
            minibatches.append(
                (
                    weight_indices,
                    words.codes[word_slice],
                    has_previous[word_slice],
                    tags[word_slice],
                )
            )
    if not minibatches:
        return

    model = Adagrad(_HIDDEN + 1, rate=1.0)
    rng = np.random.default_rng(0)
    for weight_indices, codes, has_previous, tags in minibatches * epochs:
        features = weight_indices[codes]
        features[:, 1:][
            rng.random(features[:, 1:].shape, np.float32) < _DROPOUT
        ] = _HIDDEN
        model.weights[_HIDDEN] = 0
        logits = _PRIOR_LOGIT + model.weights[features].sum(axis=1, dtype=float)
        word_probs, pair_probs = forward_backward(
            logits, float(model.weights[_COUPLING]) * has_previous
        )
        residuals = tags - word_probs
        pair_residuals = ((tags[1:] & tags[:-1]) - pair_probs)[has_previous[1:]]

        # Skip words with negligible residuals, which would only fill the model with tiny weights.
        needs_update = np.abs(residuals) > 1e-2
        model.step(features[needs_update, 1:], residuals[needs_update])
        model.step(
            np.array([[_BIAS], [_COUPLING]]),
            np.array([residuals.sum(), pair_residuals.sum()]),
        )
    updated = np.flatnonzero(model.evidence[:_HIDDEN])
    yield pa.record_batch(
        dict(place=updated, value=model.weights[updated], seen=model.evidence[updated])
    )


def _places(words: TokenizedTexts) -> np.ndarray:
    """Return the weight indices of the bias and hashed features for each vocabulary word."""
    feature_indices = (word_features(words.vocabulary) % _NUM_HASHED_FEATURES).astype(
        np.int32
    )
    return np.insert(feature_indices, 0, _BIAS, axis=1)


def _has_previous_word(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that are preceded by another word in the same text."""
    has_previous = np.ones(len(words.codes) + 1, bool)
    has_previous[words.offsets] = False
    return has_previous[:-1]
