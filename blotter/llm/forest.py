"""LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a shingle set with its own sequence of MinHash values. A tree is stored as a sorted
list of labels, so sets with a long common prefix are adjacent. Prefixes below a minimum depth are
ignored, so each label is split into a ``region`` (the LSH bucket: a hash of the tree and the
minimum-depth prefix) and a ``path`` (the remaining digits). Oversized regions are split by longer
prefixes until their leaves are small enough.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, inline, when, xxhash64

from blotter.llm.batches import build_struct_lists, mix64, slice_batches
from blotter.llm.shingles import SimilarityConfig
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import get_top_k_per_group
from blotter.workspace import materialize

_DIGITS, _DIGIT_BITS = 10, 6
_SIGNATURE_SCHEMA = """doc_id long, n_shingles long, set_key binary,
    labels array<struct<region long, path long>>"""


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate pair generation.

    Attributes:
        miss_rate: Probability that a pair exactly at the similarity threshold shares no region in
            any tree. Determines the number of trees. The false negative rate drops quickly for
            pairs above the threshold.
        least_depth: Minimum prefix length: the number of MinHash values shared within a region.
        leaf_size: Maximum number of sets per leaf. Larger regions are flagged as ``crowded``.
        neighbours: Number of nearest neighbours from crowded regions that each set is initially
            compared with.
    """

    miss_rate: float = 1e-6
    least_depth: int = 5
    leaf_size: int = 8
    neighbours: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.miss_rate < 1
            or min(self.least_depth, self.leaf_size, self.neighbours) < 1
        ):
            raise ValueError(
                "The miss rate must be between 0 and 1, and all sizes positive."
            )

    def trees(self, similarity: SimilarityConfig) -> int:
        tree_miss_rate = 1 - similarity.threshold**self.least_depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def sign(self, texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
        """Compute each text's ``n_shingles``, 128-bit shingle set hash ``set_key`` and tree labels."""
        num_trees = self.trees(similarity)
        depth = self.least_depth + _DIGITS
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=num_trees * depth, dtype="u4"
        )
        multipliers |= 1

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingle_sets = list(similarity.sets_of(batch["text"]))
                minhashes = np.array(
                    [_minhash(shingles, multipliers) for shingles in shingle_sets],
                    np.uint64,
                )
                hashes = mix64(minhashes << 32 | multipliers).reshape(-1, depth)
                digits = hashes[:, self.least_depth :] >> 64 - _DIGIT_BITS
                shifts = _DIGIT_BITS * np.arange(_DIGITS, dtype=np.uint64)
                labels = build_struct_lists(
                    len(shingle_sets),
                    np.arange(len(hashes)) // num_trees,
                    region=hashes[:, : self.least_depth].sum(axis=1).view(np.int64),
                    path=(digits << shifts).sum(axis=1).view(np.int64),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": list(map(len, shingle_sets)),
                        "set_key": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                        "labels": labels,
                    }
                )

        return texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode the labels, drop singleton regions and flag oversized regions as ``crowded``."""
        labels = signatures.select("doc_id", "n_shingles", inline("labels"))
        region_sizes = labels.groupBy("region").count().filter("count > 1")
        regions = region_sizes.select(
            "region", (col("count") > self.leaf_size).alias("crowded")
        )
        return materialize(labels.join(broadcast_if_small(regions), "region"), "forest")

    def candidates(self, entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
        """Generate candidate pairs with ``a`` < ``b``, a bounded number per set and tree.

        Uncrowded regions are covered exhaustively. In crowded regions, each set is paired with its
        top neighbours, ranked by common prefix length summed over all trees.
        """
        # Crowded regions may be split across partitions. All other regions stay in one partition.
        tiebreaker = xxhash64("region", "doc_id")
        split_keys = [
            when(col("crowded"), column) for column in (col("path"), tiebreaker)
        ]
        pairs = (
            entries.repartitionByRange("region", *split_keys)
            .sortWithinPartitions("region", "path", tiebreaker)
            .mapInArrow(
                lambda batches: _candidate_pairs(batches, self.leaf_size, similarity),
                "a long, b long, prefix long, crowded boolean",
            )
            .groupBy("a", "b")
            .agg(F.sum("prefix").alias("prefix"), bool_and("crowded").alias("crowded"))
        )
        pairs = materialize(pairs, "neighbours")
        symmetric_pairs = pairs.filter("crowded").selectExpr(
            "prefix", "stack(2, a, b, b, a) AS (a, b)"
        )
        order_by = [desc("prefix"), xxhash64("a", "b")]
        nearest = get_top_k_per_group(symmetric_pairs, ["a"], order_by, self.neighbours)
        nearest = nearest.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        return pairs.filter("NOT crowded").select("a", "b").union(nearest)


def leaf_depths(region: np.ndarray, path: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return each sorted label's shortest prefix length shared by at most ``leaf_size`` labels.

    A prefix is too short if it is common to any window of ``leaf_size + 1`` consecutive labels
    that contains the label.
    """
    window_prefixes = _common_prefix_lengths(region, path, leaf_size)
    depths = np.ones(len(region), np.int64)
    for offset in range(leaf_size + 1):
        depths_view = depths[offset : offset + len(window_prefixes)]
        np.maximum(depths_view, window_prefixes + 1, out=depths_view)
    return depths


def _common_prefix_lengths(
    region: np.ndarray, path: np.ndarray, step: int
) -> np.ndarray:
    """Return the common prefix length of labels ``step`` apart. The region counts as one digit."""
    diff_bits = path[:-step] ^ path[step:]
    common_digits = sum(
        diff_bits >> _DIGIT_BITS * digit == 0 for digit in range(_DIGITS)
    )
    return np.where(region[:-step] == region[step:], 1 + common_digits, 0)


def _candidate_pairs(
    batches: Iterator[pa.RecordBatch], leaf_size: int, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Pair each sorted label with the next one in its region and with the rest of its leaf.

    Pairs whose set sizes differ too much to reach the similarity threshold are skipped.
    """
    carryover = []
    for batch in batches:
        num_new_rows = len(batch)
        batch = pa.concat_batches([*carryover, batch])
        carryover = [batch.slice(max(len(batch) - leaf_size, 0))]
        doc_ids, n_shingles, region, path, crowded = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "n_shingles", "region", "path", "crowded")
        )
        depths = leaf_depths(region, path, leaf_size)
        for step in range(1, max(leaf_size, 2)):
            prefix_lengths = _common_prefix_lengths(region, path, step)
            is_candidate = prefix_lengths >= (1 if step == 1 else depths[:-step])
            is_candidate[: max(len(batch) - num_new_rows - step, 0)] = False
            left = np.flatnonzero(is_candidate)
            pair_sizes = np.stack([n_shingles[left], n_shingles[left + step]])
            left = left[
                similarity.holds(pair_sizes.min(axis=0), pair_sizes.sum(axis=0))
            ]
            a, b = np.sort([doc_ids[left], doc_ids[left + step]], axis=0)
            yield pa.record_batch(
                dict(a=a, b=b, prefix=prefix_lengths[left], crowded=crowded[left])
            )


def _minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature, permuting by odd multipliers modulo 2**32.

    This is random enough because the shingles are already hashed. They are processed in blocks for
    cache locality.
    """
    values = shingles.astype(np.uint32)[:, None] | 1
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(
            signature,
            (values[start : start + 256] * multipliers).min(axis=0),
            out=signature,
        )
    return signature
