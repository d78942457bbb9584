"""Spatial clustering: derive areas from the data instead of using predefined boundaries."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, struct

from blotter.analyses.questions import THEFT
from blotter.functions.geo import CITY, City
from blotter.operators.components import with_component
from blotter.operators.grid import (
    CELL,
    encode_cell_id,
    expand_to_neighbours,
    with_cell,
    explode_offsets,
)
from blotter.workspace import checkpoint

_SITE_KEYS = ["site_x", "site_y"]


def hotspot_regions(records: DataFrame, city: City = CITY) -> DataFrame:
    """Group dense grid cells that share an edge or a corner into connected regions.

    A cell is dense if its count is at least the mean over non-empty cells. A region is identified
    by its minimum cell, and each cell's row includes its region's size and total count.
    """
    cells = checkpoint(with_cell(records, city).groupBy(*CELL).count())
    threshold = cells.selectExpr(
        "(sum(count) + count(*) - 1) div greatest(count(*), 1)"
    ).scalar()
    dense_cells = cells.filter(col("count") >= threshold).withColumn(
        "node", encode_cell_id()
    )
    edges = expand_to_neighbours(dense_cells).join(
        dense_cells.selectExpr(*CELL, "node AS other"), CELL
    )

    region_window = Window.partitionBy("component")
    return (
        with_component(dense_cells, edges.select("node", "other"))
        .withColumn("lowest", F.min(struct(*CELL)).over(region_window))
        .select(
            *CELL,
            "count",
            col("lowest.cell_x").alias("region_x"),
            col("lowest.cell_y").alias("region_y"),
            count("*").over(region_window).alias("region_cells"),
            F.sum("count").over(region_window).alias("region_count"),
        )
    )


def density_clusters(
    records: DataFrame,
    category: str = THEFT,
    eps_metres: float = 100,
    min_records: int = 5,
    share_denominator: int = 2000,
    sites_per_degree: int = 10_000,
    city: City = CITY,
) -> DataFrame:
    """Run exact DBSCAN for one category over *sites*, the cells of a street-level grid.

    A site is ``core`` if the sites within ``eps_metres`` contain at least ``min_records`` and at
    least ``1 / share_denominator`` of the category's records. It is ``border`` if it is not core
    but has a core neighbour, and ``noise`` otherwise. Neighbouring core sites share a cluster,
    identified by its minimum core site. A border site joins the neighbouring cluster with the
    lowest identifier.

    Neighbour pairs are never fully enumerated. A site's neighbourhood is one interval in each
    nearby grid row, and window functions along the rows evaluate a whole interval at once.
    """
    step_x = city.metres_per_x / sites_per_degree
    step_y = city.metres_per_y / sites_per_degree
    max_dy = int(eps_metres / step_y)
    intervals = [
        (dy, int(math.sqrt(max(eps_metres**2 - (dy * step_y) ** 2, 0)) / step_x))
        for dy in range(-max_dy, max_dy + 1)
    ]
    category_records = records.filter(col("category") == category)
    street_grid = replace(city, cells_per_degree=sites_per_degree)
    counts = checkpoint(
        with_cell(category_records, street_grid)
        .groupBy(*CELL)
        .count()
        .toDF(*_SITE_KEYS, "count")
    )
    total = counts.agg(F.sum("count")).scalar()
    is_core = (col("nearby") >= min_records) & (
        col("nearby") * share_denominator >= total
    )
    sites = checkpoint(
        _with_nearby_count(counts, intervals).withColumn("is_core", is_core)
    )

    # All sites within a block of this size are mutual neighbours, so blocks can be the graph nodes.
    width, height = (
        int(eps_metres / math.sqrt(2) / step) + 1 for step in (step_x, step_y)
    )
    site_block = encode_cell_id(f"floor(site_x / {width})", f"floor(site_y / {height})")
    core_block = encode_cell_id(
        f"floor(core_x / {width})", f"floor(core_y / {height})"
    ).alias("node")
    neighbours = _nearest_core_neighbours(sites, intervals)
    links = checkpoint(neighbours.select(*_SITE_KEYS, "is_core", core_block).distinct())
    edges = links.filter("is_core").select(site_block, "node")
    labelled = with_component(links, edges)
    min_site = F.min(struct(*_SITE_KEYS)).alias("name")
    cluster_ids = labelled.filter("is_core").groupBy("component").agg(min_site)
    clusters = (
        labelled.join(cluster_ids, "component")
        .groupBy(*_SITE_KEYS)
        .agg(F.min("name").alias("name"))
    )
    return sites.join(clusters, _SITE_KEYS, "left").selectExpr(
        *_SITE_KEYS,
        "count",
        "CASE WHEN is_core THEN 'core' WHEN name IS NULL THEN 'noise' ELSE 'border' END AS role",
        "name.site_x AS cluster_x",
        "name.site_y AS cluster_y",
    )


def _with_nearby_count(sites: DataFrame, intervals: list[tuple[int, int]]) -> DataFrame:
    """Add ``nearby``, the number of records in each site's neighbourhood.

    Uses a difference array: each site adds its count at the start of each of its intervals and
    subtracts it just past the end. The running sum along a grid row gives the neighbourhood total.
    """
    start_offsets = [(-half_width, dy, 1) for dy, half_width in intervals]
    end_offsets = [(half_width + 1, dy, -1) for dy, half_width in intervals]
    return (
        explode_offsets(
            sites, [*start_offsets, *end_offsets, (0, 0, 0)], "dx", "dy", "sign"
        )
        .selectExpr("site_x + dx AS site_x", "site_y + dy AS site_y", "sign", "count")
        .groupBy(*_SITE_KEYS)
        .agg(
            expr("sum(sign * count) AS step"),
            expr("max(if(sign = 0, count, NULL)) AS count"),
        )
        .withColumn(
            "nearby", F.sum("step").over(Window.partitionBy("site_y").orderBy("site_x"))
        )
        .filter("count IS NOT NULL")
        .drop("step")
    )


def _nearest_core_neighbours(
    sites: DataFrame, intervals: list[tuple[int, int]]
) -> DataFrame:
    """Find the nearest core neighbour on each side, for each site and nearby grid row.

    Any farther core neighbour in that row and direction is in the same cluster as the nearest.
    """
    row_window = Window.partitionBy("core_y")
    core_site_x = expr("if(is_core AND dy = 0, site_x, NULL)")
    west = F.max(core_site_x).over(
        row_window.orderBy("site_x").rangeBetween(Window.unboundedPreceding, -1)
    )
    east = F.min(core_site_x).over(row_window.orderBy(desc("site_x")))
    return (
        explode_offsets(sites, intervals, "dy", "half")
        .withColumn("core_y", expr("site_y + dy"))
        .withColumn("closest", array(west, east))
        .withColumn("core_x", explode("closest"))
        .filter("abs(core_x - site_x) <= half")
    )
