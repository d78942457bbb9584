"""Cluster addresses by hourly activity profile, such as night-time versus daytime locations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from blotter.operators.kmeans import assign, compute_weighted_means, iterate_lloyd_steps
from blotter.operators.typed import filter_valid_time
from blotter.workspace import checkpoint

_HOUR_SHARE_SCALES = {f"share_{hour}": 1.0 for hour in range(24)}


def build_hour_profiles(records: DataFrame, min_records: int = 10) -> DataFrame:
    """Return ``count``, ``peak_hour`` and hourly shares per address with enough timed records."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        filter_valid_time(records.filter("address IS NOT NULL"))
        .groupBy("address")
        .agg(count("*").alias("count"), expr(f"array({hourly_counts_sql}) AS by_hour"))
        .filter(col("count") >= min_records)
        .selectExpr(
            "address",
            "count",
            "int(array_position(by_hour, array_max(by_hour))) - 1 AS peak_hour",
            *(
                f"by_hour[{hour}] / count AS {name}"
                for hour, name in enumerate(_HOUR_SHARE_SCALES)
            ),
        )
    )


def cluster_addresses(
    records: DataFrame,
    k: int = 4,
    min_records: int = 10,
    max_reassigned_share: float = 0.03,
) -> DataFrame:
    """Assign each address a ``cluster`` from 1 to ``k`` using k-means on its hourly profile.

    Addresses are weighted equally. Clusters are initialised by bucketing addresses on peak hour,
    and the result is never worse than that initial grouping. Iteration stops when the share of
    addresses closer to another cluster's mean than to their own is at most ``max_reassigned_share``.
    """
    profiles = checkpoint(build_hour_profiles(records, min_records)).withColumn(
        "weight", lit(1)
    )
    bucketed = profiles.withColumn("part", expr(f"peak_hour * {k} div 24"))
    centres = np.array(
        compute_weighted_means(bucketed, _HOUR_SHARE_SCALES, "part")
        .select(*_HOUR_SHARE_SCALES)
        .collect()
    )
    if len(centres):
        steps = iterate_lloyd_steps(profiles, _HOUR_SHARE_SCALES, centres, k)
        centres = next(
            step.earlier for step in steps if step.moved <= max_reassigned_share
        )
    return assign(profiles, _HOUR_SHARE_SCALES, centres).selectExpr(
        "address", "count", "peak_hour", "cluster + 1 AS cluster"
    )
