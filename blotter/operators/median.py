"""Weighted geometric median per group, with a guaranteed error bound.

Weiszfeld's algorithm needs hundreds of passes when one point is heavily weighted. Instead, each
pass here aggregates a group into log-polar bins around its current estimate. Replacing a bin by its
centroid can only reduce the mean distance to any point, so the optimum for the bins gives both the
next estimate and a lower bound on the true optimum. A group has converged when the exact mean
distance to its estimate is within tolerance of that bound, which usually takes two passes.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.functions.geo import CITY, City
from blotter.operators.joins import broadcast_if_small
from blotter.workspace import checkpoint

# Maximum relative error of the resulting mean distance, compared with the optimum.
TOLERANCE = 0.0008

# At this resolution, binning underestimates the mean distance to the estimate by at most 0.03%.
# A group has under 50,000 bins over the whole range of double-precision distances within a city.
_SECTORS = 128
_RING_RATIO = 1.1

_MAX_PASSES = 50
_ASSESSMENT_SCHEMA = (
    "key string, weight bigint, x double, y double, mean_metres double,"
    " settled boolean, next_x double, next_y double"
)


class BinSummary(NamedTuple):
    """The bins of one pass: centroids in metres from the latest estimate, and weight fractions."""

    centroids: np.ndarray
    shares: np.ndarray


def compute_geometric_medians(points: DataFrame, city: City = CITY) -> DataFrame:
    """Return each ``key``'s total ``weight``, median ``x``, ``y`` and the ``mean_metres`` to it.

    ``points`` has a non-null string ``key``, ``lon``, ``lat`` and a positive integer ``weight``.
    """
    scale = np.array([city.metres_per_x, city.metres_per_y])
    points = checkpoint(points)
    estimates = points.groupBy("key").agg(
        _weighted_mean("lon", "x"), _weighted_mean("lat", "y")
    )
    bins, results = None, []
    for iteration in range(_MAX_PASSES):
        estimates = broadcast_if_small(estimates)
        new_bins = checkpoint(
            _aggregate_polar_bins(points.join(estimates, "key"), iteration, city)
        )
        bins = (
            new_bins
            if bins is None
            else bins.join(estimates, "key", "left_semi").union(new_bins)
        )
        assessed = checkpoint(
            bins.groupBy("key").applyInPandas(
                lambda group: _assess_convergence(group, scale), _ASSESSMENT_SCHEMA
            )
        )
        results.append(
            assessed.where("settled").select("key", "weight", "x", "y", "mean_metres")
        )
        estimates = assessed.where("NOT settled").selectExpr(
            "key", "next_x AS x", "next_y AS y"
        )
        if estimates.isEmpty():
            return reduce(DataFrame.union, results)
    raise RuntimeError(f"Geometric medians did not settle in {_MAX_PASSES} passes.")


def _weighted_mean(column: str, alias: str) -> Column:
    return expr(f"sum({column} * weight) / sum(weight) AS {alias}")


def _aggregate_polar_bins(points: DataFrame, iteration: int, city: City) -> DataFrame:
    """Compute weight, centroid and mean distance per polar bin around each group's ``x``, ``y``."""
    return (
        points.selectExpr(
            "*", "lon - x AS dx", "lat - y AS dy", f"{iteration} AS attempt"
        )
        .withColumn("metres", city.metres(col("dx"), col("dy")))
        .selectExpr(
            "*",
            f"floor(log({_RING_RATIO}, metres)) AS ring",
            f"floor(atan2(dy * {city.metres_per_y}, dx * {city.metres_per_x})"
            f" * {_SECTORS / math.tau}) AS sector",
        )
        .groupBy("key", "attempt", "x", "y", "ring", "sector")
        .agg(
            *(_weighted_mean(name, name) for name in ("dx", "dy", "metres")),
            F.sum("weight").alias("weight"),
        )
    )


def _assess_convergence(bins: pd.DataFrame, scale: np.ndarray) -> pd.DataFrame:
    """Check whether one group's latest estimate has converged, and compute the next estimate."""
    bins_by_pass = [pass_bins for _, pass_bins in bins.groupby("attempt")]
    latest_bins = bins_by_pass[-1]
    estimate = latest_bins[["x", "y"]].to_numpy()[0]
    summaries = [
        BinSummary(
            (
                pass_bins[["x", "y"]].to_numpy()
                - estimate
                + pass_bins[["dx", "dy"]].to_numpy()
            )
            * scale,
            (pass_bins["weight"] / pass_bins["weight"].sum()).to_numpy(),
        )
        for pass_bins in bins_by_pass
    ]
    mean_distance = np.average(latest_bins["metres"], weights=latest_bins["weight"])
    best_offset, lower_bound = _minimise_by_ellipsoid(
        summaries, radius=2 * mean_distance
    )
    has_converged = mean_distance <= lower_bound * (1 + TOLERANCE)
    row = [
        latest_bins["key"].iloc[0],
        latest_bins["weight"].sum(),
        *estimate,
        mean_distance,
        has_converged,
    ]
    return pd.DataFrame([[*row, *(estimate + best_offset / scale)]])


def _minimise_by_ellipsoid(
    summaries: list[BinSummary], radius: float
) -> tuple[np.ndarray, float]:
    """Minimise the maximum mean distance over all passes' bins, using the ellipsoid method.

    Taking the maximum keeps the search from returning to a rejected estimate. Returns the best
    point and a lower bound on the objective.
    """

    def value_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        results = []
        for centroids, weights in summaries:
            offsets = point - centroids
            distances = np.hypot(*offsets.T)
            results.append(
                (weights @ distances, weights / np.maximum(distances, 1e-30) @ offsets)
            )
        return max(results, key=lambda result: result[0])

    point = best_point = np.zeros(2)
    axes = np.eye(2) * radius
    best_value = math.inf
    lower_bound = 0.0
    for _ in range(300):
        value, gradient = value_and_gradient(point)
        if value < best_value:
            best_point, best_value = point, value
        gap_bound = np.linalg.norm(axes.T @ gradient)
        lower_bound = max(lower_bound, value - gap_bound)
        if best_value - lower_bound <= best_value * 1e-6:
            break
        direction = axes.T @ gradient / gap_bound
        point = point - axes @ direction / 3
        axes = (
            (axes + (3**-0.5 - 1) * np.outer(axes @ direction, direction)) * 2 / 3**0.5
        )

    # The optimum is often exactly at a heavily weighted point, which the search only approaches.
    centroids = summaries[-1][0]
    nearest_centroid = centroids[np.hypot(*(centroids - best_point).T).argmin()]
    return (
        nearest_centroid
        if value_and_gradient(nearest_centroid)[0] <= best_value
        else best_point
    ), lower_bound
