"""Minimum covariance determinant (MCD) estimation for many groups of vectors at once.

The estimate is the mean and covariance of the most concentrated half of a group. It is computed
with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): keep the half nearest
to the current estimate, re-estimate, and stop when the determinant no longer decreases.

Each step uses every vector without sorting or collecting a group. Tasks aggregate moments into
narrow distance bins, and the nearest half is the lowest bins plus a fraction of the next one.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from blotter.llm.batches import run_bounds
from blotter.operators.joins import broadcast_by_row_count
from blotter.workspace import checkpoint, materialize

_BLOCK_VECTORS = 1024

# Upper edges of the squared-distance bins, log-spaced with eight bins per doubling.
_DISTANCE_BIN_EDGES = 2.0 ** np.arange(-8, 12, 1 / 8)

# The final reweighting step uses all vectors within this quantile of the raw MCD ellipsoid.
_REWEIGHTED_SHARE = 0.975

_ESTIMATE_SCHEMA = "group long, center array<double>, whitening array<double>, volume double, gain double"


def robust_estimates(
    vectors: DataFrame,
    min_stddevs: list[float],
    support: float = 0.5,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each ``group`` with its robust ``center`` and row-major ``whitening`` matrix.

    Args:
        vectors: Rows with a bigint ``group``, its ``group_size`` and a ``vector``.
        min_stddevs: Per-dimension standard deviations whose squares are added to the variances.
            This regularization stops a dimension that is constant in most of a group from making
            the covariance singular or turning every small deviation into an outlier.
        support: Fraction of each group used for the estimate. The rest may be arbitrary outliers.
        tolerance: A group has converged once a step shrinks its ellipsoid's mean radius by less
            than this fraction. ``min_stddevs`` bounds the radius from below, which guarantees
            convergence.
    """
    block_id = pmod(xxhash64("vector"), ceil(col("group_size") / _BLOCK_VECTORS))
    blocks = vectors.groupBy("group", block_id).agg(
        expr("flatten(collect_list(vector)) AS vectors")
    )
    blocks = materialize(blocks.select("group", "vectors"), "vectors")
    spreads = np.array(min_stddevs)

    def run_step(
        estimates: DataFrame | None, num_groups: int, fraction: float | None
    ) -> DataFrame:
        def update_estimate(
            key: tuple, partials: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _estimate_group(key[0].as_py(), partials, spreads, fraction)

        input_blocks = blocks
        if estimates is not None:
            input_blocks = blocks.join(
                broadcast_by_row_count(estimates, num_groups * len(spreads) ** 2),
                "group",
            )
        binned_moments = input_blocks.mapInArrow(
            partial(_moments_by_distance_bin, spreads=spreads),
            "group long, volume double, moments binary",
        )
        return checkpoint(
            binned_moments.groupBy("group").applyInArrow(
                update_estimate, _ESTIMATE_SCHEMA
            )
        )

    active = run_step(None, 0, support)
    converged = [active.limit(0)]
    num_groups = num_active = active.count()
    while num_active:
        estimates = run_step(active, num_active, support)
        converged.append(estimates.filter(col("gain") < tolerance))
        active = estimates.filter(col("gain") >= tolerance)
        num_active = active.count()
    return run_step(reduce(DataFrame.union, converged), num_groups, None).drop(
        "volume", "gain"
    )


def mahalanobis(dimensions: int) -> Column:
    """Return the Mahalanobis distance of ``vector``, given ``center`` and ``whitening`` columns."""
    axes = f"sequence(0, {dimensions - 1})"
    term = f"whitening[i * {dimensions} + j] * (vector[j] - center[j])"
    squared_component = (
        f"aggregate(sequence(0, i), 0D, (z, j) -> z + {term}, z -> z * z)"
    )
    return expr(
        f"sqrt(aggregate({axes}, 0D, (total, i) -> total + {squared_component}))"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance correction for a normal sample trimmed to its central ``fraction``."""
    cutoff = chi_square_quantile(fraction, dimensions) / (dimensions + 2)
    return fraction / _wilson_hilferty_normal(dimensions + 2).cdf(cutoff ** (1 / 3))


def _moments_by_distance_bin(
    batches: Iterator[pa.RecordBatch], spreads: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of the vectors, each with a leading 1, per group and distance bin.

    Until an estimate exists, distances are measured from the median of each vector's random block.
    """
    dims = len(spreads)
    chunks = (
        batch[start : start + 128]
        for batch in batches
        for start in range(0, len(batch), 128)
    )
    for chunk in chunks:
        totals = defaultdict(
            lambda: np.zeros((len(_DISTANCE_BIN_EDGES) + 1, dims + 1, dims + 1))
        )
        for block in chunk.to_struct_array():
            vectors = block["vectors"].values.to_numpy().reshape(-1, dims).astype(float)
            if "center" in block:
                whitening = block["whitening"].values.to_numpy().reshape(dims, dims)
                scaled = (vectors - block["center"].values.to_numpy()) @ whitening.T
            else:
                scaled = vectors - np.median(vectors, axis=0)
                scaled /= np.hypot(1.4826 * np.median(np.abs(scaled), axis=0), spreads)
            bin_idx = np.searchsorted(_DISTANCE_BIN_EDGES, (scaled**2).sum(axis=1))
            order = np.argsort(bin_idx)
            starts = run_bounds(bin_idx[order])[:-1]
            augmented = np.insert(vectors[order], 0, 1, axis=1)
            moments = np.add.reduceat(
                augmented[:, :, None] * augmented[:, None, :], starts
            )
            volume = block["volume"].as_py() if "center" in block else np.inf
            totals[block["group"].as_py(), volume][bin_idx[order[starts]]] += moments
        yield pa.RecordBatch.from_pylist(
            [
                dict(group=g, volume=v, moments=total.tobytes())
                for (g, v), total in totals.items()
            ]
        )


def _estimate_group(
    group: int,
    partials: Iterator[pa.RecordBatch],
    spreads: np.ndarray,
    fraction: float | None,
) -> pa.RecordBatch:
    """Estimate a group's center and whitening matrix from the nearest ``fraction`` of its vectors.

    If ``fraction`` is None, run the reweighting step, which uses all inliers and at least half of
    the group.
    """
    dims = len(spreads)
    binned_moments = np.zeros((len(_DISTANCE_BIN_EDGES) + 1, dims + 1, dims + 1))
    for batch in partials:
        previous_volume = batch["volume"][0].as_py()
        for moments in batch["moments"]:
            binned_moments += np.frombuffer(moments.as_buffer()).reshape(
                binned_moments.shape
            )

    counts = binned_moments[:, 0, 0]
    if fraction is None:
        fraction = _REWEIGHTED_SHARE
        num_inliers = counts[
            : np.searchsorted(_DISTANCE_BIN_EDGES, chi_square_quantile(fraction, dims))
            + 1
        ].sum()
        support_size = max(num_inliers, counts.sum() / 2)
    else:
        support_size = fraction * counts.sum()
    bin_weights = np.clip(
        support_size - (counts.cumsum() - counts), 0, counts
    ) / np.maximum(counts, 1)
    moments = np.tensordot(bin_weights, binned_moments, 1) / support_size

    center = moments[0, 1:]
    covariance = (moments[1:, 1:] - np.outer(center, center)) * _consistency_factor(
        fraction, dims
    )
    cholesky_factor = np.linalg.cholesky(covariance + np.diag(spreads**2))
    volume = np.log(np.diag(cholesky_factor)).mean()
    estimate = {
        "group": group,
        "center": center,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
        "volume": volume,
        "gain": previous_volume - volume,
    }
    return pa.RecordBatch.from_pylist([estimate])
