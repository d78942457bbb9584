"""Cluster near-duplicate documents with a MinHash LSH forest.

1. Deduplicate documents with identical shingle sets, so copies add no cost to later steps.
2. Generate candidate pairs from neighbors in the forest and verify them on their full sets.
3. Merge the verified edges into connected components.
4. Run an exact search for more edges in crowded regions that still hold several components.

Two similar documents therefore end up in the same component whenever they share a region in any
tree. Texts are read twice and never shuffled, and full shingle sets are materialized only for
documents that share a region.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first

from blotter.llm.batches import select_texts
from blotter.llm.crowds import find_remaining_links
from blotter.llm.forest import LshForest
from blotter.llm.shingles import SimilarityConfig, confirmed, shingle_sets
from blotter.operators.components import find_connected_components
from blotter.operators.joins import broadcast_if_small
from blotter.workspace import release_unused, materialize


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    block_shingles: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Only ASCII letters are lowercased. A null text or one without words has an empty shingle set
    and matches nothing. Duplicate rows get the same result, and rows with a null id are dropped.

    Args:
        block_shingles: Task size for the exact search. Does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is true for the smallest id
        in each component.
    """
    texts = select_texts(documents, id_col, text_col)
    signatures = materialize(forest.sign(texts, similarity), "signatures")
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("labels").alias("labels"))
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    entries = forest.entries(distinct_sets)
    shingles = _candidate_shingle_sets(texts, entries, similarity)
    lsh_components = _compute_components(
        confirmed(forest.candidates(entries, similarity), shingles, similarity)
    )

    crowded_entries = _relabel_components(
        entries.filter("crowded").withColumn("component", col("doc_id")), lsh_components
    )
    exact_components = _compute_components(
        find_remaining_links(crowded_entries, shingles, similarity, block_shingles)
    )

    representatives = distinct_sets.select("set_key", col("doc_id").alias("component"))
    return (
        signatures.join(
            _relabel_components(
                _relabel_components(representatives, lsh_components), exact_components
            ),
            "set_key",
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _candidate_shingle_sets(
    texts: DataFrame, entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the deduplicated shingle sets of the documents that appear in ``entries``.

    Duplicate rows would all land in one task and fan out when joined with the duplicates of each
    paired document.
    """
    candidate_ids = broadcast_if_small(entries.select("doc_id").distinct())
    shingles = materialize(
        shingle_sets(texts.join(candidate_ids, "doc_id", "semi"), similarity),
        "shingles",
    )
    duplicate_ids = shingles.groupBy("doc_id").count().filter("count > 1")
    return (
        shingles
        if duplicate_ids.isEmpty()
        else materialize(shingles.distinct(), "shingles")
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Return the connected components, broadcast if small, and release intermediate results."""
    edges = materialize(edges, "links")
    release_unused(edges.sparkSession)
    components = find_connected_components(edges)
    release_unused(edges.sparkSession)
    return broadcast_if_small(components, store=False)


def _relabel_components(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each ``component`` with its new label from ``component_mapping``, if it has one."""
    joined = df.join(component_mapping.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
