"""Weighted k-means using Lloyd's algorithm with caller-supplied initial centres.

MLlib chooses its own initial centres. Supplying them gives a guarantee: no iteration increases the
squared error, so the result is never worse than the initial clustering.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pandas_udf, struct

# Maps each coordinate column to its scale factor (distance per unit).
Scales = Mapping[str, float]

# Squared distances below this are floating-point noise.
_EPSILON = 1e-24


class LloydStep(NamedTuple):
    """The result of one iteration of Lloyd's algorithm.

    Attributes:
        centres: The centres of the non-empty clusters, in ascending order.
        means: The weighted mean of each cluster's points.
        earlier: The centres from the previous iteration.
        moved: The fraction of the total weight reassigned since the previous iteration.
    """

    centres: np.ndarray
    means: np.ndarray
    earlier: np.ndarray
    moved: float


def assign(points: DataFrame, scales: Scales, centres: np.ndarray) -> DataFrame:
    """Add ``cluster``, the nearest centre's index (lowest on ties), and ``squared_distance``."""
    scale = np.array(list(scales.values()))

    # Use a UDF: in SQL, every new set of centres would generate a method too long for the JIT.
    @pandas_udf("cluster int, squared_distance double")
    def find_nearest_centre(coordinates: pd.DataFrame) -> pd.DataFrame:
        squared_distances = (
            ((coordinates.to_numpy()[:, None] - centres) * scale) ** 2
        ).sum(axis=2)
        return pd.DataFrame(
            {
                "cluster": squared_distances.argmin(1),
                "squared_distance": squared_distances.min(1),
            }
        )

    assigned = points.withColumn("_nearest", find_nearest_centre(struct(*scales)))
    return assigned.select(*points.columns, "_nearest.*")


def compute_weighted_means(points: DataFrame, scales: Scales, *keys: str) -> DataFrame:
    """Return the weighted mean of each coordinate and the total ``weight`` per group."""
    means = (
        expr(f"sum({column} * weight) / sum(weight) AS {column}") for column in scales
    )
    return points.groupBy(*keys).agg(*means, F.sum("weight").alias("weight"))


def iterate_lloyd_steps(
    points: DataFrame, scales: Scales, centres: np.ndarray, k: int, max_steps: int = 300
) -> Iterator[LloydStep]:
    """Refine up to ``k`` centres, yielding each iteration so the caller can test for convergence.

    ``points`` has the coordinates and a positive ``weight``, and should be materialised. Each
    iteration collects at most ``k * k`` rows to the driver. Missing centres and those of empty
    clusters are reinitialised at the points farthest from their nearest centre.
    """
    columns = list(scales)
    centres = previous_centres = np.unique(centres, axis=0)
    cluster_id_map: dict[int, int] = {}
    for _ in range(max_steps):
        previously_assigned = assign(
            points, scales, previous_centres
        ).withColumnRenamed("cluster", "before")
        assigned = assign(previously_assigned.drop("squared_distance"), scales, centres)
        transitions = (
            compute_weighted_means(assigned, scales, "before", "cluster")
            .toArrow()
            .to_pandas()
        )

        weights = transitions.groupby("cluster")["weight"].sum()
        weighted_sums = (
            transitions[columns]
            .mul(transitions["weight"], axis=0)
            .groupby(transitions["cluster"])
            .sum()
        )
        means = weighted_sums.div(weights, axis=0).to_numpy()
        is_reassigned = (
            transitions["before"].map(cluster_id_map) != transitions["cluster"]
        )
        reassigned_fraction = transitions["weight"][is_reassigned].sum() / weights.sum()
        yield LloydStep(
            centres[weights.index], means, previous_centres, reassigned_fraction
        )

        if len(means) < k:
            candidates = assigned.where(col("squared_distance") > _EPSILON)
            farthest = candidates.orderBy(desc("squared_distance"), *columns).select(
                *columns
            )
            means = np.vstack([means, *farthest.take(k - len(means))])
        previous_centres = centres
        centres, new_cluster_ids = np.unique(means, axis=0, return_inverse=True)
        cluster_id_map = dict(zip(weights.index, new_cluster_ids.ravel()))
    raise RuntimeError(f"k-means did not settle in {max_steps} steps.")
