"""Where patrols should wait so that incidents lie close to them."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, width_bucket

from blotter.functions.geo import CITY, City
from blotter.operators.kmeans import (
    Scales,
    assign,
    compute_weighted_means,
    iterate_lloyd_steps,
)
from blotter.operators.median import compute_geometric_medians
from blotter.operators.typed import filter_within_city
from blotter.workspace import checkpoint

# The warm start cuts the city into about this many columns and rows.
_WARM_COLUMNS, _WARM_ROWS = 80, 60


def locate_city_posts(
    records: DataFrame,
    across: int = 5,
    down: int = 4,
    tolerance_metres: float = 20,
    city: City = CITY,
) -> DataFrame:
    """``across * down`` posts by k-means, or one per position if there are fewer positions.

    The search starts from an even division of the city, so its squared distance is never greater
    than that division's. It ends when every post serves some record and lies within the tolerance
    of their mean position. Posts are numbered from west to east.
    """
    k = across * down
    scales = {"lon": city.metres_per_x, "lat": city.metres_per_y}
    points = checkpoint(_count_by_position(records, city))
    posts = np.array(sorted(points.select(*scales).take(k + 1)))
    if len(posts) > k:
        start = _warm_start_centres(points, scales, across, down, city)
        for step in iterate_lloyd_steps(points, scales, start, k):
            posts = step.centres
            drift = np.linalg.norm((step.means - posts) * list(scales.values()), axis=1)
            if len(posts) == k and drift.max() <= tolerance_metres:
                break

    x, y = (lit(axis).cast("array<double>") for axis in posts.reshape(-1, 2).T.tolist())
    return (
        assign(points, scales, posts)
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("count"),
            expr("sum(sqrt(squared_distance) * weight) AS metres"),
        )
        .select(
            expr("cluster + 1 AS post"),
            get(x, "cluster").alias("post_x"),
            get(y, "cluster").alias("post_y"),
            "count",
            expr("metres / count AS mean_metres"),
        )
        .orderBy("post")
    )


def locate_district_posts(records: DataFrame, city: City = CITY) -> DataFrame:
    """Each district's standby point, within 0.1% of the least mean distance to its records."""
    points = _count_by_position(
        records.where("pddistrict IS NOT NULL"), city, "pddistrict"
    )
    medians = compute_geometric_medians(
        points.withColumnRenamed("pddistrict", "key"), city
    )
    return medians.toDF("pddistrict", "count", "post_x", "post_y", "mean_metres")


def _count_by_position(records: DataFrame, city: City, *keys: str) -> DataFrame:
    return (
        filter_within_city(records, city)
        .groupBy(*keys, "lon", "lat")
        .agg(count("*").alias("weight"))
    )


def _warm_start_centres(
    points: DataFrame, scales: Scales, across: int, down: int, city: City
) -> np.ndarray:
    """A warm start: k-means on the centroids of a coarse lattice, in place of dozens of passes.

    The lattice refines the even division. Its size depends neither on the records nor on the city's
    map grid, which may be as fine as the caller likes.
    """
    bounds = city.bounds
    scale = np.array(list(scales.values()))
    columns = across * max(_WARM_COLUMNS // across, 1)
    rows = down * max(_WARM_ROWS // down, 1)
    lattice = {
        "column": width_bucket("lon", lit(bounds.x_min), lit(bounds.x_max), columns),
        "row": width_bucket("lat", lit(bounds.y_min), lit(bounds.y_max), rows),
    }
    cells = (
        compute_weighted_means(points.withColumns(lattice), scales, *lattice)
        .toArrow()
        .to_pandas()
    )
    cells = cells.sort_values(list(lattice))
    centroids = cells[list(scales)].to_numpy() * scale
    weights = cells["weight"].to_numpy()

    xs = np.linspace(bounds.x_min, bounds.x_max, 2 * across + 1)[1::2]
    ys = np.linspace(bounds.y_min, bounds.y_max, 2 * down + 1)[1::2]
    centres, owners = np.array(list(product(xs, ys))) * scale, None
    for _ in range(200):
        errors = ((centroids[:, None] - centres) ** 2).sum(axis=2)
        if np.array_equal(owners, errors.argmin(axis=1)):
            break
        owners = errors.argmin(axis=1)
        means = [
            np.average(centroids, 0, weights * (owners == owner))
            for owner in np.unique(owners)
        ]
        worst_served = np.argsort(-errors.min(axis=1) * weights)[
            : across * down - len(means)
        ]
        centres = np.vstack([means, centroids[worst_served]])
    return centres / scale
