"""Point-in-polygon and distance-to-border queries, implemented as joins to edge lookup tables.

Spark evaluates higher-order array functions without code generation, so testing a point against an
edge is expensive. Most edges are therefore pruned up front, once per map tile. The lookup tables
scale with the polygons, not the points, and no point is shuffled as long as they can be broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    isnull,
    least,
    lit,
    min_by,
    nanvl,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from blotter.functions.geo import CITY, Box, City
from blotter.operators.joins import broadcast_if_small
from blotter.operators.typed import with_columns_once
from blotter.workspace import checkpoint

# Edges are bucketed into this many latitude bands, so a point is only tested against edges at or
# near its own latitude.
_BANDS = 2048

# Tiles along each side of the map. The distance grid is coarser because it is built per polygon.
_LOCATING_TILES, _DISTANCE_TILES = 128, 32

# Floating-point tolerances, so that rounding never prunes a borderline edge.
_SLACK_DEGREES, _SLACK_FACTOR = 1e-9, 1.000001


@dataclass(frozen=True)
class _TileGrid:
    """A ``side`` by ``side`` tile grid over a box, in row-major order from the south-west."""

    box: Box
    side: int

    def column(self, x: Column) -> Column:
        return _bucket_index(x, self.box.x_min, self.box.x_max, self.side)

    def row(self, y: Column) -> Column:
        return _bucket_index(y, self.box.y_min, self.box.y_max, self.side)

    def holding(self, x: Column, y: Column) -> Column:
        """Return the ID of the tile containing the point, or -1 if it is not inside the box."""
        return when(
            self.box.holds(x, y), self.row(y) * self.side + self.column(x)
        ).otherwise(-1)

    def point(
        self, x_fraction: Column | float, y_fraction: Column | float
    ) -> dict[str, Column]:
        """Return ``lon`` and ``lat`` at the given fractions of the width and height of ``tile``."""
        box, tile = self.box, col("tile")
        width = (box.x_max - box.x_min) / self.side
        height = (box.y_max - box.y_min) / self.side
        return {
            "lon": box.x_min + (tile % self.side + x_fraction) * width,
            "lat": box.y_min + (floor(tile / self.side) + y_fraction) * height,
        }


def extract_polygon_edges(polygons: DataFrame) -> DataFrame:
    """Explode polygons into one row of ``name`` and ``edge`` per edge.

    ``polygons`` has ``name`` and ``vertices``, a ring of ``x``, ``y`` points. Rings with fewer than
    three vertices or a non-finite coordinate are dropped. Edges are oriented south to north, so
    that adjacent polygons get identical results on a shared border.
    """
    is_finite = "coalesce(abs(v.x) < double('inf') AND abs(v.y) < double('inf'), false)"
    return (
        polygons.filter(f"size(vertices) >= 3 AND forall(vertices, v -> {is_finite})")
        .selectExpr("name", "vertices", "posexplode(vertices) AS (place, a)")
        .selectExpr("name", "a", "vertices[(place + 1) % size(vertices)] AS b")
        .selectExpr(
            "name", "if(a.y <= b.y, a, b) AS low", "if(a.y <= b.y, b, a) AS high"
        )
        .selectExpr(
            "name",
            "struct(low.x AS x1, low.y AS y1, high.x AS x2, high.y AS y2) AS edge",
        )
    )


def with_containing_polygon(
    points: DataFrame, edges: DataFrame, city: City = CITY
) -> DataFrame:
    """Add ``located``: the lowest name among the polygons containing the point, or null.

    Uses ray casting: a polygon contains a point if an odd number of its edges pass strictly east of
    it. An edge includes its southern endpoint only. ``points`` has ``lon`` and ``lat``.

    All points in a tile that no edge touches have the same result, so only its centre is tested.
    """

    def band_index(lat_column: str) -> Column:
        return _bucket_index(
            col(lat_column), city.bounds.y_min, city.bounds.y_max, _BANDS
        )

    edges_by_band = broadcast_if_small(
        edges.withColumn(
            "band", explode(sequence(band_index("edge.y1"), band_index("edge.y2")))
        )
        .groupBy("band", "name")
        .agg(collect_list("edge").alias("edges"))
        .groupBy("band")
        .agg(expr("sort_array(collect_list(struct(name, edges))) AS outlines"))
    )
    intersection_x = "e.x1 + (lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)"
    crosses_ray = f"e.y1 <= lat AND lat < e.y2 AND lon < {intersection_x}"
    containing_polygons = (
        f"filter(outlines, o -> size(filter(o.edges, e -> {crosses_ray})) % 2 = 1)"
    )
    polygon_name = expr(f"get({containing_polygons}, 0).name")

    grid = _TileGrid(city.bounds, _LOCATING_TILES)
    edge_free_tiles = broadcast_if_small(
        _find_edge_free_tiles(edges, grid)
        .withColumns(grid.point(0.5, 0.5))
        .withColumn("band", band_index("lat"))
        .join(edges_by_band, "band", "left")
        .select("tile", polygon_name.alias("tile_holder"))
    )
    joined = (
        points.join(
            edge_free_tiles, grid.holding(col("lon"), col("lat")) == col("tile"), "left"
        )
        .withColumn("band", when(isnull("tile"), band_index("lat")))
        .join(edges_by_band, "band", "left")
    )
    located = with_columns_once(joined, located=coalesce("tile_holder", polygon_name))
    return located.select(*points.columns, "located")


def with_border_distance(
    points: DataFrame, edges: DataFrame, name_column: str, city: City = CITY
) -> DataFrame:
    """Add ``border_metres``: the distance to the border of the ``name_column`` polygon, or null."""
    grid = _TileGrid(city.bounds, _DISTANCE_TILES)
    candidates = (
        _find_nearest_edge_candidates(edges, grid, city)
        .unionByName(
            edges.filter("name IS NOT NULL").selectExpr("name", "-1 AS tile", "edge")
        )
        .groupBy("tile", "name")
        .agg(collect_set("edge").alias("edges"))
        .groupBy("tile")
        .agg(expr("map_from_entries(collect_list(struct(name, edges))) AS outlines"))
    )
    polygon_edges = col("outlines")[col(name_column)]
    fractions = transform(polygon_edges, lambda edge: _project_onto_edge(edge, city))
    distances = zip_with(
        polygon_edges,
        fractions,
        lambda edge, fraction: hypot(*_offset_from_edge(edge, fraction, city)),
    )
    return (
        points.withColumn("tile", grid.holding(col("lon"), col("lat")))
        .join(broadcast_if_small(candidates), "tile", "left")
        .select(*points.columns, array_min(distances).alias("border_metres"))
    )


def _find_edge_free_tiles(edges: DataFrame, grid: _TileGrid) -> DataFrame:
    """Return each ``tile`` that does not intersect the bounding box of any edge."""
    west = least("edge.x1", "edge.x2")
    east = greatest("edge.x1", "edge.x2")
    south, north = col("edge.y1"), col("edge.y2")
    columns = sequence(
        grid.column(west - _SLACK_DEGREES), grid.column(east + _SLACK_DEGREES)
    )
    rows = sequence(grid.row(south - _SLACK_DEGREES), grid.row(north + _SLACK_DEGREES))
    intersected_tiles = (
        edges.withColumn("column", explode(columns))
        .withColumn("row", explode(rows))
        .selectExpr(f"row * {grid.side} + column AS tile")
        .distinct()
    )
    all_tiles = edges.sparkSession.range(grid.side**2).toDF("tile")
    return all_tiles.join(broadcast(intersected_tiles), "tile", "left_anti")


def _find_nearest_edge_candidates(
    edges: DataFrame, grid: _TileGrid, city: City
) -> DataFrame:
    """Return, per polygon ``name`` and ``tile``, each ``edge`` that may be nearest to a point in it.

    Edges are compared with an anchor: a vertex of their polygon near the tile's centre. The points
    closer to a vertex than to an edge form a convex region, so an edge that is farther than the
    anchor at all four corners is farther throughout the tile and can be pruned. The remaining edges
    may appear more than once.
    """
    vertex_distance = city.metres(expr("lon - edge.x1"), expr("lat - edge.y1"))
    anchors = checkpoint(
        edges.withColumn("tile", explode(sequence(lit(0), lit(grid.side**2 - 1))))
        .withColumns(grid.point(0.5, 0.5))
        .groupBy("name", "tile")
        .agg(
            min_by("edge.x1", vertex_distance).alias("x"),
            min_by("edge.y1", vertex_distance).alias("y"),
        )
    )
    edge = col("edge")
    edge_length = city.metres(edge.x2 - edge.x1, edge.y2 - edge.y1)
    offset_x, offset_y = _offset_from_edge(edge, _project_onto_edge(edge, city), city)
    return (
        anchors.selectExpr(
            "*", "inline(array((0, 0), (0, 1), (1, 0), (1, 1))) AS (east, north)"
        )
        .withColumns(grid.point(col("east"), col("north")))
        .withColumn(
            "reach", city.metres(expr("lon - x"), expr("lat - y")) * _SLACK_FACTOR
        )
        .join(broadcast_if_small(edges, store=False), "name")
        .filter(vertex_distance <= col("reach") + edge_length)
        .filter(nanvl(sqrt(offset_x**2 + offset_y**2), lit(0.0)) <= col("reach"))
        .select("name", "tile", "edge")
    )


def _project_onto_edge(edge: Column, city: City) -> Column:
    """Return the fraction along an edge, from 0 to 1, of the point nearest to ``lon``, ``lat``."""
    x = col("lon") - edge.x1
    y = col("lat") - edge.y1
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    scale_ratio_sq = (city.metres_per_y / city.metres_per_x) ** 2
    fraction = try_divide(
        x * dx + scale_ratio_sq * y * dy, dx * dx + scale_ratio_sq * dy * dy
    )
    return least(greatest(fraction, lit(0.0)), lit(1.0))


def _offset_from_edge(
    edge: Column, fraction: Column, city: City
) -> tuple[Column, Column]:
    """Return the metres east and north to ``lon``, ``lat`` from ``fraction`` along an edge."""
    x = col("lon") - edge.x1 - fraction * (edge.x2 - edge.x1)
    y = col("lat") - edge.y1 - fraction * (edge.y2 - edge.y1)
    return x * city.metres_per_x, y * city.metres_per_y


def _bucket_index(value: Column, low: float, high: float, num_buckets: int) -> Column:
    """Return the value's equal-width bucket in ``low`` to ``high``, clamped to the valid range."""
    position = (value - low) * (num_buckets / (high - low))
    return least(greatest(position, lit(0.0)), lit(num_buckets - 1.0)).cast("int")
