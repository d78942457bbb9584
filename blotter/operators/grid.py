"""Spatial joins implemented as equi-joins on grid cells to avoid a cross join."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
)

from blotter.functions.geo import CITY, City
from blotter.operators.joins import broadcast_if_small
from blotter.operators.typed import filter_within_city

CELL = ["cell_x", "cell_y"]

# Offsets from a cell to itself and its eight neighbours.
NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))

# Tiles along each side of the city in the spatial index for area and station lookups.
_TILES_PER_SIDE = 32

_IS_INSIDE = "x_min < lon AND lon < x_max AND y_min < lat AND lat < y_max"


def with_cell(records: DataFrame, city: City = CITY) -> DataFrame:
    """Filter to records inside the city and add ``lon``, ``lat``, ``cell_x`` and ``cell_y``."""
    return filter_within_city(records, city).withColumns(city.cell())


def encode_cell_id(x: str = "cell_x", y: str = "cell_y") -> Column:
    """Pack two 32-bit grid coordinates, given as SQL expressions, into one bigint ID."""
    return expr(f"shiftleft(bigint({x}), 32) + {y}")


def generate_all_cells(spark: SparkSession, city: City = CITY) -> DataFrame:
    """Return ``cell_x`` and ``cell_y`` for every grid cell in the city."""
    columns, rows = city.cell_columns, city.cell_rows
    return spark.range(columns.start, columns.stop).selectExpr(
        "int(id) AS cell_x", f"explode(sequence({rows[0]}, {rows[-1]})) AS cell_y"
    )


def explode_offsets(
    df: DataFrame, offsets: Iterable[tuple[int, ...]], *names: str
) -> DataFrame:
    """Replicate each row once per offset, storing the offset's values in the named columns."""
    structs = ", ".join(f"struct({', '.join(map(str, offset))})" for offset in offsets)
    return df.selectExpr("*", f"inline(array({structs})) AS ({', '.join(names)})")


def expand_to_neighbours(
    cells: DataFrame, offsets: Iterable[tuple[int, int]] = NEIGHBOUR_OFFSETS
) -> DataFrame:
    """Replicate each row to the cells at the given offsets, which are kept as ``dx`` and ``dy``."""
    return explode_offsets(cells, offsets, "dx", "dy").withColumns(
        {"cell_x": expr("cell_x + dx"), "cell_y": expr("cell_y + dy")}
    )


def join_areas(points: DataFrame, areas: DataFrame, city: City = CITY) -> DataFrame:
    """Join each point to every rectangle that strictly contains it, adding ``area_id``.

    ``points`` has ``lon`` and ``lat`` and may be a stream. Rectangles with null, NaN or reversed
    bounds match nothing. Coordinates outside the city are clamped to the nearest edge tile, so they
    still match, and even an infinite rectangle is indexed in a bounded number of tiles.
    """
    valid_areas = areas.filter(
        "x_min < x_max AND y_min < y_max AND NOT (isnan(x_max) OR isnan(y_max))"
    )
    candidates = _join_on_tile(points, valid_areas, 0, city)
    return candidates.filter(_IS_INSIDE).select(*points.columns, "area_id")


def join_areas_within(
    points: DataFrame, areas: DataFrame, metres: float, city: City = CITY
) -> DataFrame:
    """Join each point to every rectangle within ``metres``, adding ``area_id`` and ``inside``.

    The rectangles' bounds must not be reversed.
    """
    distance = city.metres(
        expr("greatest(x_min - lon, lon - x_max, 0D)"),
        expr("greatest(y_min - lat, lat - y_max, 0D)"),
    )
    matches = _join_on_tile(points, areas, metres + 1, city).filter(distance <= metres)
    return matches.select(*points.columns, "area_id", expr(_IS_INSIDE).alias("inside"))


def join_nearest(points: DataFrame, sites: DataFrame, city: City = CITY) -> DataFrame:
    """Add the nearest ``site`` and its distance in ``metres``, breaking ties by lowest ``site``.

    ``points`` has ``lon`` and ``lat`` inside the city; ``sites`` has ``site`` and finite
    ``site_x`` and ``site_y``, which may be outside it. Each tile keeps only the sites that can be
    nearest to a point in it: those at most one tile diagonal farther from its centre than the
    closest site. The result is empty if ``sites`` is empty.
    """
    bounds = city.bounds
    width = (bounds.x_max - bounds.x_min) / _TILES_PER_SIDE
    height = (bounds.y_max - bounds.y_min) / _TILES_PER_SIDE
    tile_keys = ["tile_x", "tile_y"]
    for axis in tile_keys:
        sites = sites.withColumn(
            axis, expr(f"explode(sequence(0, {_TILES_PER_SIDE - 1}))")
        )
    centre_distance = city.metres(
        expr(f"site_x - ({bounds.x_min}D + (tile_x + 0.5D) * {width}D)"),
        expr(f"site_y - ({bounds.y_min}D + (tile_y + 0.5D) * {height}D)"),
    )
    search_margin = city.metres(lit(width), lit(height)) * 1.001
    candidates = (
        sites.withColumn("from_centre", centre_distance)
        .withColumn(
            "limit",
            F.min("from_centre").over(Window.partitionBy(*tile_keys)) + search_margin,
        )
        .filter("from_centre <= limit")
        .groupBy(*tile_keys)
        .agg(collect_list(struct("site", "site_x", "site_y")).alias("candidates"))
    )

    def to_distance_struct(candidate: Column) -> Column:
        metres = city.metres(
            col("lon") - candidate.site_x, col("lat") - candidate.site_y
        )
        return struct(metres.alias("metres"), candidate.site.alias("site"))

    return (
        points.withColumns(_tile_columns("lon", "lat", city))
        .join(broadcast_if_small(candidates), tile_keys)
        .withColumn("nearest", array_min(transform("candidates", to_distance_struct)))
        .select(*points.columns, "nearest.site", "nearest.metres")
    )


def _join_on_tile(
    points: DataFrame, areas: DataFrame, margin: float, city: City
) -> DataFrame:
    """Join each point to the rectangles that touch its tile when buffered by ``margin`` metres."""
    margin_x = margin / city.metres_per_x
    margin_y = margin / city.metres_per_y
    min_tile, max_tile = (
        _tile_columns(f"x_{edge} {margin_x}D", f"y_{edge} {margin_y}D", city)
        for edge in ("min -", "max +")
    )
    tiled_areas = areas.select("area_id", "x_min", "x_max", "y_min", "y_max")
    for axis in min_tile:
        tiled_areas = tiled_areas.withColumn(
            axis, explode(sequence(min_tile[axis], max_tile[axis]))
        )
    tiled_points = points.withColumns(_tile_columns("lon", "lat", city))
    return tiled_points.join(
        broadcast_if_small(tiled_areas, store=False), list(min_tile)
    )


def _tile_columns(x: str, y: str, city: City) -> dict[str, Column]:
    def tile_index(value: str, low: float, high: float) -> Column:
        position = f"({value} - {low}D) * {_TILES_PER_SIDE / (high - low)}D"
        return expr(f"int(least(greatest({position}, 0D), {_TILES_PER_SIDE - 1}D))")

    bounds = city.bounds
    return {
        "tile_x": tile_index(x, bounds.x_min, bounds.x_max),
        "tile_y": tile_index(y, bounds.y_min, bounds.y_max),
    }
