"""Connected components of a graph given as an edge list.

Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020) is applied until no edges remain. This takes a logarithmic number of iterations even on long
paths, and a high-degree node only costs a partial aggregation and a splittable skew join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from blotter.operators.joins import broadcast_by_row_count, broadcast_if_small
from blotter.workspace import checkpoint, checkpoint_and_count


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` ID to rows that have a bigint ``node`` column.

    ``edges`` has two node columns; direction, duplicates and self-loops are ignored. Two rows
    get the same ``component`` if and only if a path connects their nodes.
    """
    labelled = nodes.join(
        broadcast_if_small(find_connected_components(edges), store=False),
        "node",
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node ID."""
    contractions = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        representatives, node_count = checkpoint_and_count(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append((representatives, node_count))
        lookup = broadcast_by_row_count(representatives, node_count)
        edges, edge_count = _deduplicate_edges(
            edges.join(lookup.toDF("a", "leader_a"), "a")
            .join(lookup.toDF("b", "leader_b"), "b")
            .select("leader_a", "leader_b")
        )
    if not contractions:
        return edges.toDF("node", "component")

    roots, resolved_count = contractions.pop()
    for representatives, node_count in reversed(contractions):
        root_lookup = broadcast_by_row_count(
            roots.toDF("leader", "root"), resolved_count
        )
        roots = representatives.join(root_lookup, "leader", "left")
        roots = roots.selectExpr("node", "coalesce(root, leader) AS leader")
        resolved_count = node_count
    roots = checkpoint(roots) if contractions else roots
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return checkpoint(
        roots.join(
            broadcast_by_row_count(component_ids, resolved_count), "leader"
        ).drop("leader")
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the checkpointed edges and their count."""
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return checkpoint_and_count(
        non_loop_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest seeded hash."""
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        .groupBy("node")
        .agg(min_by("other", xxhash64(lit(seed), "other")).alias("leader"))
    )
