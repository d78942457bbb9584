"""Exact search for links that nearest-neighbour search missed in dense regions of the forest.

Only links between different connected components matter. Three lossless steps narrow the search:

1. Skip regions whose shingle sets all belong to one component. This handles large clusters of
   near-duplicates.
2. Drop sets with too few shingles that also occur in another component. This handles documents that
   share only a passage, and heavily edited copies.
3. Compare the remaining sets, which are close to the threshold, in tiles of bounded size. Each tile
   is a matrix multiplication in its own task. A candidate group's largest component is not compared
   with itself, and each tile returns a spanning forest of its links rather than all matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from blotter.llm.batches import (
    search_sorted,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
    segment_sums,
)
from blotter.llm.exchange import (
    map_with_responses,
    merge_across_chunks,
    lookup_merged_values,
    store_chunks,
)
from blotter.llm.shingles import SimilarityConfig
from blotter.operators.joins import broadcast_by_row_count, broadcast_if_small
from blotter.workspace import checkpoint_and_count

# Sentinel for "multiple components". A collision with a real component id only reduces pruning.
_MULTI_COMPONENT_FLAG = np.uint64(2**63)

# Added to each set's shingle count when sizing blocks, which also bounds the sets per block.
_PER_SET_OVERHEAD = 256


def find_remaining_links(
    members_df: DataFrame,
    sets_df: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return enough links ``a``, ``b`` to connect components that have similar sets in a region.

    Args:
        members_df: ``region``, ``doc_id``, ``n_shingles`` and ``component`` of dense-region entries.
        sets_df: ``doc_id`` and ``shingles`` for at least those documents.
        block_shingles: Upper bound on the average number of shingles on each side of a tile.
    """
    candidates_df, row_count = checkpoint_and_count(_build_candidate_groups(members_df))
    if row_count:
        overlap_df = broadcast_by_row_count(
            _count_cross_component_shingles(candidates_df, row_count, sets_df),
            row_count,
        )
        candidates_df, row_count = checkpoint_and_count(
            candidates_df.join(overlap_df, ["doc_id", "n_shingles"])
        )
        candidates_df, row_count = checkpoint_and_count(
            _filter_linkable_sets(candidates_df, row_count, similarity)
        )
    if not row_count:
        return candidates_df.selectExpr("doc_id AS a", "doc_id AS b")
    candidate_sets_df = sets_df.join(
        broadcast_by_row_count(candidates_df.select("doc_id"), row_count),
        "doc_id",
        "semi",
    )
    # Range partitioning balances sets across tasks; hashing would skew several tiles onto some.
    return (
        _assign_tiles(candidates_df, row_count, block_shingles)
        .join(candidate_sets_df, "doc_id")
        .repartitionByRange("crowd", "row", "column")
        .groupBy("crowd", "row", "column")
        .applyInArrow(lambda tile: _compare(tile, similarity), "a long, b long")
    )


def _build_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Group the sets of multi-component regions by the region's largest component (``crowd``).

    The same sets share a region in many trees, so deduplicating by this key compares them only once.
    """
    largest_component = expr("min_by(component, struct(-count, component)) AS crowd")
    multi_component_df = (
        members_df.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(largest_component, count("*").alias("n"))
        .filter("n > 1")
    )
    columns = ["crowd", "doc_id", "n_shingles", "component"]
    return (
        members_df.join(broadcast_if_small(multi_component_df), "region")
        .select(*columns)
        .distinct()
    )


def _count_cross_component_shingles(
    candidates_df: DataFrame, row_count: int, sets_df: DataFrame
) -> DataFrame:
    """Count each candidate set's shingles that also occur in another component, as ``foreign``."""
    doc_components_df = candidates_df.select("doc_id", "component").distinct()
    chunks_df = store_chunks(
        sets_df.join(broadcast_by_row_count(doc_components_df, row_count), "doc_id")
        .withColumnRenamed("shingles", "text")
        .mapInArrow(
            _build_chunks,
            "ids array<long>, components array<long>, sizes array<long>, shingles binary, n long",
        )
    )

    def get_shingle_components(chunk: dict) -> tuple[np.ndarray, np.ndarray]:
        components = np.repeat(chunk["components"], chunk["sizes"])
        return np.frombuffer(chunk["shingles"], np.uint64), components.view(np.uint64)

    def merge_components(components: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_component = np.minimum.reduceat(components, starts)
        return np.where(
            min_component == np.maximum.reduceat(components, starts),
            min_component,
            _MULTI_COMPONENT_FLAG,
        )

    def count_shared_shingles(chunk: dict, responses: pa.Table) -> pa.Table:
        shared = (
            lookup_merged_values(get_shingle_components(chunk)[0], responses)
            == _MULTI_COMPONENT_FLAG
        )
        shared = segment_sums(shared, lengths_to_offsets(chunk["sizes"]))
        return pa.table(
            {"doc_id": chunk["ids"], "n_shingles": chunk["sizes"], "foreign": shared}
        )

    [(total_shingles,)] = chunks_df.groupBy().sum("n").collect()
    responses = merge_across_chunks(
        chunks_df, get_shingle_components, merge_components, total_shingles
    )
    return map_with_responses(
        chunks_df,
        responses,
        count_shared_shingles,
        "doc_id long, n_shingles long, foreign long",
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 * 1024 * 1024):
        data, offsets = flat_bytes(batch["text"])
        chunk = {
            "ids": batch["doc_id"].to_numpy(),
            "components": batch["component"].to_numpy(),
            "sizes": np.diff(offsets) // 8,
            "shingles": data.tobytes(),
            "n": len(data) // 8,
        }
        yield pa.RecordBatch.from_pylist([chunk])


def _filter_linkable_sets(
    candidates_df: DataFrame, row_count: int, similarity: SimilarityConfig
) -> DataFrame:
    """Keep sets whose best-case similarity meets the threshold.

    The best case is that the smallest possible match contains all their cross-component shingles.
    """
    max_overlap = col("foreign")
    size = col("n_shingles")
    linkable_df = candidates_df.filter(
        similarity.holds(max_overlap, size + max_overlap)
    )
    min_sizes_df = linkable_df.groupBy("crowd").agg(F.min(size).alias("smallest"))
    linkable_df = linkable_df.join(
        broadcast_by_row_count(min_sizes_df, row_count), "crowd"
    )
    return linkable_df.filter(similarity.holds(max_overlap, size + col("smallest")))


def _assign_tiles(
    candidates_df: DataFrame, row_count: int, block_shingles: int
) -> DataFrame:
    """Assign each set to a ``block`` and replicate it to that block's (``row``, ``column``) tiles.

    Sets outside the group's largest component fill the first blocks, and only those blocks are used
    as rows. Small blocks increase parallelism and large ones reduce replication, so block size grows
    with the square root of the group size until it reaches ``block_shingles``.
    """

    def block_count_sql(condition: str) -> str:
        total_size = f"sum(if({condition}, n_shingles + {_PER_SET_OVERHEAD}, 0))"
        return f"ceil(greatest({total_size} / {block_shingles}, sqrt(count_if({condition})) / 3))"

    block_counts_df = candidates_df.groupBy("crowd").agg(
        expr(block_count_sql("component != crowd")).alias("outside"),
        expr(block_count_sql("component = crowd")).alias("inside"),
        expr("min(component) < max(component) AS divided"),
    )
    block_sql = "if(component = crowd, outside + pmod(lot, inside), pmod(lot, outside))"
    paired_blocks_sql = (
        "sequence(0, if(component = crowd, outside, outside + inside) - 1)"
    )
    return (
        candidates_df.join(
            broadcast_by_row_count(block_counts_df.filter("divided"), row_count),
            "crowd",
        )
        .withColumn("lot", xxhash64("doc_id"))
        .selectExpr(
            "crowd",
            "doc_id",
            "component",
            f"{block_sql} block",
            f"explode({paired_blocks_sql}) other",
        )
        .selectExpr(
            "*", "least(block, other) AS row", "greatest(block, other) AS column"
        )
    )


def _compare(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    block = tile["block"].to_numpy()
    in_row, in_column = (block == tile[side].to_numpy() for side in ("row", "column"))
    shingle_sets = tile["shingles"].combine_chunks()
    overlaps, size_sums = _pairwise_overlaps(
        shingle_sets.filter(in_row), shingle_sets.filter(in_column)
    )
    component_ids, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    pairs = np.add.outer(codes[in_row] * len(component_ids), codes[in_column])
    pairs = np.unique(pairs[similarity.holds(overlaps, size_sums)])

    parents = list(range(len(component_ids)))
    links = []
    for pair in np.column_stack(np.divmod(pairs, len(component_ids))).tolist():
        root_a, root_b = (_root(parents, node) for node in pair)
        if root_a != root_b:
            parents[root_a] = root_b
            links.append(pair)
    return pa.table(
        dict(zip("ab", component_ids[np.array(links, np.int64).reshape(-1, 2).T]))
    )


def _pairwise_overlaps(
    left: pa.Array, right: pa.Array, stripe_width: int = 4096
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and the sum of set sizes for every left-right pair of sets."""
    sides = [
        (data.view(np.uint64), byte_offsets // 8)
        for data, byte_offsets in map(flat_bytes, (left, right))
    ]
    common_shingles = np.intersect1d(*(shingles for shingles, _ in sides))
    sparse_matrices = []
    for shingles, offsets in sides:
        found, col_indices = search_sorted(common_shingles, shingles)
        sparse_matrices.append(
            (len(offsets) - 1, offsets_to_parent_indices(offsets)[found], col_indices)
        )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for stripe in range(-(-len(common_shingles) // stripe_width)):
        matrices = []
        for num_rows, row_indices, col_indices in sparse_matrices:
            in_stripe = col_indices // stripe_width == stripe
            matrices.append(
                np.zeros(
                    (num_rows, min(stripe_width, len(common_shingles))), np.float32
                )
            )
            matrices[-1][
                row_indices[in_stripe], col_indices[in_stripe] % stripe_width
            ] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps, np.add.outer(*(np.diff(offsets) for _, offsets in sides))


def _root(parents: list[int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
