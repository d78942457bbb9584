"""Quality filtering of documents whose text statistics are outliers for their language and source.

Two fixed rules reject very short and very repetitive texts. Each remaining text is mapped to a
feature vector of transformed statistics and rejected if its Mahalanobis distance from its peer
group's robust estimate is too large. There are no per-statistic, per-language or per-source
thresholds.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, xxhash64

from blotter.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    byte_mask,
    as_list,
    search_sorted,
    ngram_hashes,
    offsets_to_parent_indices,
    places,
    mix64,
    slice_batches,
    segment_sums,
    select_texts,
)
from blotter.llm.outliers import chi_square_quantile, mahalanobis, robust_estimates
from blotter.operators.joins import broadcast_if_small
from blotter.workspace import checkpoint, materialize

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_marks": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
]

# Maps each feature expression to the minimum spread assumed among typical texts. Proportions are
# square-root transformed to stabilize the variance of small counts.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_short_words / n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.02,
    "sqrt(n_marks / word_chars)": 0.02,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(n_dup_lines / n_lines)": 0.15,
}


def quality_verdicts(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail: float = 1e-6,
    min_group: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's text statistics and whether it passes the quality filter.

    A null or empty text has no words and fails the fixed rules. A null language or source is
    treated as a regular value. Duplicate rows get the same verdict, and rows with a null id are
    dropped. Feature vectors are deduplicated before fitting, so that a heavily duplicated text
    cannot dominate the estimate.

    Args:
        min_words: Minimum number of words for a text to pass.
        max_repeat_percent: Maximum percentage of a text's words that may be in repeated trigrams.
        tail: Tail probability of a multivariate normal that sets the distance threshold.
        min_group: Minimum number of distinct vectors in a language and source group. Smaller groups
            fall back to the whole language, then the whole corpus. If the corpus is also too small,
            only the fixed rules apply.

    Returns:
        A DataFrame with ``doc_id``; ``n_words``; ``word_chars``, the code points in words;
        ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
        ``n_repeat_words``; ``base_failed``, whether a fixed rule failed; ``kept``; and the
        Mahalanobis ``distance``, if available.
    """
    language, source = (documents[name] for name in (language_col, source_col))
    group_keys = {
        "peers": xxhash64(language.isNull(), language, source.isNull(), source),
        "language": xxhash64(language.isNull(), language),
    }
    schema = ", ".join(
        f"{name} long" for name in ["doc_id", *group_keys, *_COUNT_COLUMNS]
    )
    counts = select_texts(documents, id_col, text_col, **group_keys).mapInArrow(
        _compute_text_counts, schema
    )
    failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    vector_expr = (
        f"if(base_failed OR n_words = 0, NULL, array({', '.join(_STATISTICS)}))"
    )
    stats = materialize(counts, "text-statistics").withColumn(
        "base_failed", expr(failed_expr)
    )
    stats = stats.withColumn("vector", expr(vector_expr))

    estimates = broadcast_if_small(_fit_group_estimates(stats, min_group))
    max_distance = chi_square_quantile(1 - tail, len(_STATISTICS)) ** 0.5
    return (
        stats.join(estimates, "peers", "left")
        .withColumn("distance", mahalanobis(len(_STATISTICS)))
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            f"NOT base_failed AND coalesce(distance, 0) <= {max_distance} AS kept",
            "distance",
        )
    )


def _fit_group_estimates(stats: DataFrame, min_group: int) -> DataFrame:
    """Fit an estimate per language and source, using the most specific group with enough data."""
    vectors = (
        stats.filter("vector IS NOT NULL")
        .select("peers", "language", "vector")
        .distinct()
    )
    vectors = materialize(vectors, "distinct-vectors")
    levels = vectors.groupBy("peers", "language").count()
    levels = levels.selectExpr(
        "*", "posexplode(array(peers, language, 0L)) AS (level, group)"
    )
    group_sizes = levels.groupBy("group").agg(F.sum("count").alias("group_size"))
    levels = checkpoint(
        levels.join(group_sizes.filter(col("group_size") >= min_group), "group")
    )

    selected_groups = levels.groupBy("peers").agg(
        min_by("group", "level").alias("group")
    )
    memberships = levels.join(selected_groups.select("group"), "group", "semi")
    memberships = broadcast_if_small(memberships.select("peers", "group", "group_size"))
    estimates = robust_estimates(
        vectors.join(memberships, "peers"), list(_STATISTICS.values())
    )
    return selected_groups.join(estimates, "group")


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ignored_bytes = WHITE_SPACE + bytes(range(0x80, 0xC0))
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], lower=False)
        lines = [
            list(filter(bytes.strip, text.split(b"\n")))
            for text in as_list(batch["text"])
        ]
        counts = {
            "n_words": np.diff(words.offsets),
            "word_chars": segment_sums(
                ~byte_mask(words.data, ignored_bytes), words.text_offsets
            ),
            "n_short_words": segment_sums(
                words.ends - words.starts <= 3, words.offsets
            ),
            "n_repeat_words": segment_sums(_in_repeated_windows(words), words.offsets),
            "n_lines": list(map(len, lines)),
            "n_dup_lines": [
                len(doc_lines) - len(set(doc_lines)) for doc_lines in lines
            ],
        }
        for name, chars in _CHARACTER_CLASSES.items():
            positions = np.flatnonzero(byte_mask(words.data, chars.encode()))
            counts[name] = np.diff(np.searchsorted(positions, words.text_offsets))
        keys = {name: batch[name] for name in ("doc_id", "peers", "language")}
        yield pa.record_batch(keys | counts)


def _in_repeated_windows(words: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    """Return a mask of the words in an n-gram that occurs more than once in the same text."""
    ngram_ends = np.flatnonzero(places(words.offsets) >= ngram_size - 1)
    hashes = ngram_hashes(
        mix64(words.codes.astype(np.uint64) + 2), words.offsets, ngram_size
    )
    hashes = (mix64(hashes) + offsets_to_parent_indices(words.offsets).view(np.uint64))[
        ngram_ends
    ]
    sorted_hashes = np.sort(hashes)
    is_repeated, _ = search_sorted(
        np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]), hashes
    )
    mask = np.zeros(len(words.codes), bool)
    mask[ngram_ends[is_repeated, None] - np.arange(ngram_size)] = True
    return mask
