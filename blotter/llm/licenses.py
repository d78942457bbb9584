"""Detect license texts and notices using the Dice coefficient of word bigrams.

A license is usually a small part of a document, so templates are compared against windows of the
text. Bigrams that occur in any template are grouped into candidate passages. Sets of sizes a and b
can reach a coefficient t only if a >= b * t / (2 - t), and this size filter prunes nearly every
passage-template pair before any set is built. The scan is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.batches import (
    TokenizedTexts,
    search_sorted,
    ngram_hashes,
    hash_values,
    build_struct_lists,
    run_bounds,
    slice_batches,
    select_texts,
)
from blotter.llm.license_texts import default_templates

# Maps equivalent spellings and wordings to their canonical form.
_CANONICAL_WORDS = {
    b"distributed": b"licensed",
    b"https": b"http",
    b"licence": b"license",
    b"licenced": b"licensed",
    b"released": b"licensed",
    b"sublicence": b"sublicense",
    b"v": b"version",
}

_MATCH_SCHEMA = "doc_id long, matches array<struct<license string, dice double, start long, end long>>"


class _Match(NamedTuple):
    """A bigram window that matches a template.

    ``merit`` is the ranking score: the number of shared bigrams minus the number found in only one
    of the window and the template.
    """

    merit: int
    dice: float
    template: int
    first: int
    last: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
    gap_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` of each document, highest score first.

    Case, punctuation, line breaks and a few spelling variants are ignored. Each match has a
    ``license``, a ``dice`` coefficient, and a ``start`` and exclusive ``end`` in code points. When
    matches overlap, the highest-scoring one is kept, with ties going to the earlier template. Null
    or empty texts have no matches, duplicate rows each get a result, and rows with a null id are
    dropped.

    Args:
        templates: Pairs of license name and text. Each text needs at least two words.
        gap_words: Maximum run of non-template words, such as an author list, within a match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and up to 1.")
    templates = default_templates() if templates is None else templates
    scanner = _LicenseScanner(templates, threshold, gap_words)
    return select_texts(documents, id_col, text_col).mapInArrow(
        scanner.scan, _MATCH_SCHEMA
    )


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], threshold: float, gap: int
    ) -> None:
        self._names = pa.array([name for name, _ in templates], pa.string())
        words, bigrams = _tokenize_with_bigrams(
            pa.array([text for _, text in templates], pa.string())
        )
        self._sets = [
            set(hashes[1:].tolist())
            for hashes in np.split(bigrams, words.offsets[1:-1])
        ]
        if not all(self._sets):
            raise ValueError(
                "There must be templates, and each needs at least two words."
            )
        self._known = np.array(sorted(set().union(*self._sets)), np.uint64)
        self._holds = np.array(
            [
                [b in bigram_set for bigram_set in self._sets]
                for b in self._known.tolist()
            ]
        )
        sizes = np.array([len(bigram_set) for bigram_set in self._sets])
        self._least = np.ceil(sizes * threshold / (2 - threshold) - 1e-9)
        self._threshold, self._gap = threshold, gap

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, bigrams = _tokenize_with_bigrams(batch["text"])
            match_rows = np.array(list(self._matches(bigrams, words.offsets))).reshape(
                -1, 5
            )
            score, _, template, first, last = match_rows.astype(np.int64).T
            text_idx, start, end = words.spans(first - 1, last)
            order = np.lexsort([start, -score, text_idx])
            matches = build_struct_lists(
                len(batch),
                text_idx[order],
                license=self._names.take(template[order]),
                dice=match_rows[order, 1],
                start=start[order],
                end=end[order],
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    def _matches(self, bigrams: np.ndarray, offsets: np.ndarray) -> Iterator[_Match]:
        in_vocab, vocab_idx = search_sorted(self._known, bigrams)
        hits = np.flatnonzero(in_vocab)
        segment_ids = np.cumsum(np.diff(hits, prepend=0) > self._gap + 2)
        bounds = run_bounds(segment_ids + np.searchsorted(offsets, hits, side="right"))
        for passage in np.flatnonzero(np.diff(bounds) >= self._least.min()):
            hit_slice = slice(bounds[passage], bounds[passage + 1])
            overlap_counts = self._holds[np.unique(vocab_idx[hit_slice])].sum(axis=0)
            candidates = [
                match
                for template in np.flatnonzero(overlap_counts >= self._least)
                for match in self._windows(
                    bigrams,
                    hits[hit_slice][self._holds[vocab_idx[hit_slice], template]],
                    template,
                )
            ]
            covered = set()
            for match in sorted(
                candidates, key=lambda match: (-match.merit, -match.dice)
            ):
                if covered.isdisjoint(window := range(match.first, match.last + 1)):
                    covered.update(window)
                    yield match

    def _windows(
        self, bigrams: np.ndarray, hits: np.ndarray, template: int
    ) -> Iterator[_Match]:
        """Yield the dense runs of a template's hits whose Dice coefficient meets the threshold."""
        template_bigrams = self._sets[template]
        for first, last in _dense_runs(
            hits.tolist(), self._threshold, self._least[template]
        ):
            window = set(bigrams[first : last + 1].tolist())
            overlap = len(window & template_bigrams)
            total_size = len(window) + len(template_bigrams)
            if 2 * overlap >= self._threshold * total_size - 1e-9:
                yield _Match(
                    3 * overlap - total_size,
                    2 * overlap / total_size,
                    template,
                    first,
                    last,
                )


def _dense_runs(
    hits: list[int], threshold: float, min_hits: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last position of each locally optimal run of at least ``min_hits`` hits.

    In the test ``2 * overlap >= threshold * total_size``, a hit adds ``2 - threshold`` and any
    other bigram subtracts ``threshold``, so the best windows are the maximum-sum subarrays.
    """
    first = 0
    while first < len(hits):
        score = best_score = 2 - threshold
        last = first
        for i in range(first + 1, len(hits)):
            score -= threshold * (hits[i] - hits[i - 1] - 1)
            if score <= 0:
                break
            if (score := score + 2 - threshold) > best_score:
                best_score, last = score, i
        if last + 1 - first >= min_hits:
            yield hits[first], hits[last]
        first = last + 1


def _tokenize_with_bigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and the hash of the bigram ending at each word."""
    words = TokenizedTexts(texts, lower=True, plain=True)
    hashes = hash_values(words.vocabulary)
    variants, replacements = (
        hash_values(pa.array(terms)) for terms in zip(*_CANONICAL_WORDS.items())
    )
    for variant, replacement in zip(variants, replacements):
        hashes[hashes == variant] = replacement
    return words, ngram_hashes(hashes[words.codes], words.offsets, 2)
