"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The mixture weights depend on the token's *bucket*: the counts of its contexts,
binned by powers of two. Weights are fitted by expectation-maximization (EM) on leave-one-out
counts, where each training document is predicted from the counts of all other training documents.

All n-grams are counted, without pruning. The counts are never collected to the driver; only the
weights are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from blotter.llm.batches import (
    TokenizedTexts,
    search_sorted,
    ngram_hashes,
    group_hashes,
    hash_values,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
    slice_batches,
    segment_sums,
    select_texts,
    expand_group_values,
)
from blotter.llm.exchange import (
    map_with_responses,
    merge_across_chunks,
    lookup_merged_values,
    store_chunks,
)
from blotter.workspace import materialize

_CHUNK_SCHEMA = """doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary,
    codes binary, tokens long, train_tokens long, train_documents long"""
_EVENT_SCHEMA = (
    "bucket long, cell long, tokens long, types double, estimates array<double>"
)
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""

# Words never contain whitespace, so they cannot collide with the end token.
_END_TOKEN = b"\n"


@dataclass(frozen=True)
class _ModelParams:
    """Model parameters other than the n-gram counts. ``weights`` has one row per bucket."""

    order: int
    tokens: int
    documents: int
    types: int = 0
    buckets: np.ndarray | None = None
    weights: np.ndarray | None = None


def language_model_scores(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    leave_self_out: bool = False,
    chunk_bytes: int = 6 * 1024 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train an n-gram model on the documents that are not ``held_out``, then score all documents.

    Texts are tokenized into words, with ASCII letters lowercased, followed by one end token. A null
    or empty text has only the end token. Out-of-vocabulary words share one symbol. Duplicate rows
    are counted separately, rows with a null ID are dropped, and a null ``held_out`` is treated as
    false. If there is no training data, all scores are 0.

    Args:
        order: Maximum n-gram length, from 1 to 5.
        leave_self_out: Exclude each training document's own counts when scoring it, so that its
            score is comparable with those of held-out documents. Use this for perplexity filtering.
        chunk_bytes: Bytes of text that a task processes at a time. Does not affect the result.

    Returns:
        A DataFrame with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
        training), the corpus-wide ``train_tokens``, and two log10 probabilities: ``base_score``
        from a unigram model with add-0.5 smoothing, and ``score`` from the interpolated model.
    """
    if not 1 <= order <= 5:
        raise ValueError("The order must be from 1 to 5.")
    is_training = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = select_texts(documents, id_col, text_col, training=is_training)
    chunks = store_chunks(
        texts.mapInArrow(partial(_build_chunks, size=chunk_bytes), _CHUNK_SCHEMA)
    )
    [totals] = (
        chunks.groupBy()
        .sum("tokens", "train_tokens", "train_documents")
        .fillna(0)
        .collect()
    )
    model = _ModelParams(order, tokens=totals[1], documents=totals[2])

    def count_ngrams(n: int) -> DataFrame:
        extract_ngrams = partial(_training_ngrams, n=n)
        responses = merge_across_chunks(
            chunks, extract_ngrams, np.add.reduceat, totals[0], chunk_bytes // 6
        )
        return responses.withColumn("n", lit(n))

    counts = reduce(DataFrame.union, map(count_ngrams, range(1, order + 1)))
    events = map_with_responses(
        chunks, counts, partial(_held_out_events, model=model), _EVENT_SCHEMA
    )
    score_chunk = partial(
        _score, model=_fit_bucket_weights(model, events), leave_self_out=leave_self_out
    )
    return map_with_responses(chunks, counts, score_chunk, _SCORE_SCHEMA)


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, usable_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by ``counts``.

    Each component in ``usable_mask`` gets a pseudocount of one, so its weight is never zero. The
    objective is strictly concave, so EM converges to the unique maximum.
    """
    weights = usable_mask / usable_mask.sum()
    delta = 1.0
    while delta > 1e-6:
        new_weights = (
            weights * ((counts / (estimates @ weights)) @ estimates) + usable_mask
        )
        new_weights /= new_weights.sum()
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    return weights


def _fit_bucket_weights(model: _ModelParams, events: DataFrame) -> _ModelParams:
    """Aggregate held-out events into a bounded number of cells per bucket and fit its weights."""
    estimate_sums = array(*(F.sum(col("estimates")[n]) for n in range(model.order)))
    cells = events.groupBy("bucket", "cell").agg(
        F.sum("tokens").alias("tokens"),
        F.sum("types").alias("types"),
        estimate_sums.alias("totals"),
    )
    cells = materialize(cells, "held-out-events")
    [(vocab_size,)] = cells.selectExpr(
        "bigint(round(coalesce(sum(types), 0)))"
    ).collect()

    def fit_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, bucket_cells in zip(batch["bucket"].to_numpy(), batch["cells"]):
                token_counts, totals = bucket_cells.values.flatten()
                token_counts = token_counts.to_numpy()
                totals = totals.flatten().to_numpy()
                means = totals.reshape(-1, model.order) / token_counts[:, None]
                means = np.insert(means, 0, 1 / (vocab_size + 1), axis=1)
                weights = fit_mixture_weights(
                    means,
                    token_counts,
                    _usable_components(bucket[None], model.order)[0],
                )
                yield pa.record_batch({"bucket": [bucket], "weights": [weights]})

    buckets = cells.groupBy("bucket").agg(
        expr("collect_list(struct(tokens, totals)) AS cells")
    )
    bucket_weights = sorted(
        buckets.mapInArrow(fit_buckets, "bucket long, weights array<double>").collect()
    )
    return replace(
        model,
        types=vocab_size,
        buckets=np.array([bucket for bucket, _ in bucket_weights], np.int64),
        weights=np.reshape(
            [weights for _, weights in bucket_weights], (-1, model.order + 1)
        ),
    )


def _build_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive documents into one row per chunk, with dictionary-encoded token hashes."""
    for batch in slice_batches(batches, size):
        words = TokenizedTexts(batch["text"], lower=True)
        vocabulary = hash_values(
            pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
        )
        codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1).astype(
            "<u4"
        )
        lengths = np.diff(words.offsets) + 1
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        chunk = {
            "doc_ids": batch["doc_id"].to_numpy(),
            "training": is_training,
            "lengths": lengths,
            "vocabulary": vocabulary.tobytes(),
            # Byte stream split (all first bytes, then all second bytes, etc.) compresses better.
            "codes": codes.view(np.uint8).reshape(-1, 4).T.tobytes(),
            "tokens": lengths.sum(),
            "train_tokens": lengths[is_training].sum(),
            "train_documents": is_training.sum(),
        }
        yield pa.RecordBatch.from_pylist([chunk])


class _ChunkTokens:
    """A chunk's concatenated tokens, dictionary-encoded as ``codes`` into a hashed ``vocabulary``."""

    def __init__(self, chunk: dict) -> None:
        self.codes = (
            np.frombuffer(chunk["codes"], np.uint8)
            .reshape(4, -1)
            .T.flatten()
            .view("<u4")
        )
        self.vocabulary = np.frombuffer(chunk["vocabulary"], np.uint64)
        self.lengths = np.array(chunk["lengths"])
        self.offsets = lengths_to_offsets(self.lengths)
        self.training = np.repeat(chunk["training"], self.lengths)

    def grams(self, n: int) -> np.ndarray:
        return ngram_hashes(self.vocabulary[self.codes], self.offsets, n)

    def word_counts(self, answers: pa.Table) -> np.ndarray:
        """Return each token's unigram count in the training set."""
        return _counts(self.vocabulary, answers, 1)[self.codes]

    def estimates(
        self, answers: pa.Table, model: _ModelParams, deleted: bool
    ) -> tuple[np.ndarray, list]:
        """Return each token's bucket and its maximum-likelihood estimate for every order.

        A context's count is the count of the (n-1)-gram ending at the previous token or, at the
        start of a document, the number of documents. Bucket IDs use six bits per context. If
        ``deleted`` is true, counts exclude the token's own document. An n-gram can only repeat in a
        document where its (n-1)-gram does, so each order rechecks only those positions.
        """
        is_excluded = self.training & deleted
        repeated = np.flatnonzero(is_excluded)
        doc_indices = offsets_to_parent_indices(self.offsets).view(np.uint64)
        context_counts = model.tokens - is_excluded * np.repeat(
            self.lengths, self.lengths
        )
        buckets = (context_counts > 0).astype(np.int32)
        estimates = []
        doc_starts = self.offsets[:-1]
        for n in range(1, model.order + 1):
            ngrams = self.grams(n)
            counts = (
                self.word_counts(answers) if n == 1 else _counts(ngrams, answers, n)
            )
            order, bounds = group_hashes(
                mix64(mix64(ngrams[repeated]) + doc_indices[repeated])
            )
            in_doc_counts = expand_group_values(np.diff(bounds), order, bounds)
            counts -= is_excluded
            counts[repeated] -= in_doc_counts - 1
            repeated = repeated[in_doc_counts > 1]

            estimates.append(counts / np.maximum(context_counts, 1, out=context_counts))
            if n < model.order:
                context_counts = np.roll(counts, 1)
                context_counts[doc_starts] = model.documents - is_excluded[
                    doc_starts
                ].astype(np.int64)
                buckets |= np.frexp(context_counts)[1] << 6 * n
        return buckets.astype(np.int64), estimates


def _counts(ngrams: np.ndarray, answers: pa.Table, n: int) -> np.ndarray:
    return lookup_merged_values(ngrams, answers.filter(pc.equal(answers["n"], n))).view(
        np.int64
    )


def _usable_components(buckets: np.ndarray, order: int) -> np.ndarray:
    """Return a per-bucket mask of valid distributions: the uniform and those with a seen context."""
    context_seen = buckets[:, None] >> 6 * np.arange(order) & 63 > 0
    return np.insert(context_seen, 0, True, axis=1)


def _training_ngrams(chunk: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _ChunkTokens(chunk)
    if n == 1:
        unigram_counts = np.bincount(
            tokens.codes[tokens.training], minlength=len(tokens.vocabulary)
        )
        return tokens.vocabulary, unigram_counts
    return tokens.grams(n), tokens.training


def _held_out_events(chunk: dict, answers: pa.Table, model: _ModelParams) -> pa.Table:
    """Compute leave-one-out estimates for training tokens and bin similar estimates into cells.

    Each token also adds the reciprocal of its word count to ``types``, which sums to the
    vocabulary size.
    """
    tokens = _ChunkTokens(chunk)
    buckets, estimates = tokens.estimates(answers, model, deleted=True)
    cell_ids = mix64(buckets.view(np.uint64))
    for estimate in estimates:
        # Use the exponent bits of the double to bin the estimate by power of two.
        cell_ids = mix64(cell_ids + (estimate.view(np.uint64) >> 52))
    order, bounds = group_hashes(cell_ids[tokens.training])
    order = np.flatnonzero(tokens.training)[order]

    totals = np.column_stack(
        [segment_sums(estimate[order], bounds) for estimate in estimates]
    ).ravel()
    return pa.table(
        {
            "bucket": buckets[order[bounds[:-1]]],
            "cell": cell_ids[order[bounds[:-1]]].view(np.int64),
            "tokens": np.diff(bounds),
            "types": segment_sums(1 / tokens.word_counts(answers)[order], bounds),
            "estimates": pa.ListArray.from_arrays(
                model.order * np.arange(len(bounds)), totals
            ),
        }
    )


def _score(
    chunk: dict, answers: pa.Table, model: _ModelParams, leave_self_out: bool
) -> pa.Table:
    tokens = _ChunkTokens(chunk)
    buckets, estimates = tokens.estimates(answers, model, deleted=leave_self_out)
    encoded = pa.array(buckets).dictionary_encode()
    buckets = encoded.dictionary.to_numpy()
    bucket_indices = encoded.indices.to_numpy()

    # Buckets with no held-out events fall back to equal weights over their usable components.
    weights = _usable_components(buckets, model.order).astype(float)
    weights /= weights.sum(axis=1, keepdims=True)
    fitted, model_rows = search_sorted(model.buckets, buckets)
    weights[fitted] = model.weights[model_rows]
    components = [1 / (model.types + 1), *estimates]
    mixture_probs = sum(
        weight[bucket_indices] * component
        for weight, component in zip(weights.T, components)
    )

    counts = tokens.word_counts(answers)
    unigram_probs = (counts + 0.5) / (model.tokens + 0.5 * (model.types + 1))
    return pa.table(
        {
            "doc_id": chunk["doc_ids"],
            "held_out": np.logical_not(chunk["training"]),
            "n_tokens": tokens.lengths,
            "n_known": segment_sums(counts > 0, tokens.offsets),
            "train_tokens": np.full(len(tokens.lengths), model.tokens),
            "base_score": segment_sums(np.log10(unigram_probs), tokens.offsets),
            "score": segment_sums(np.log10(mixture_probs), tokens.offsets),
        }
    )
