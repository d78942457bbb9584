"""Partition districts into contiguous, compact patrol beats with balanced load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, explode_outer, expr, lit

from blotter.functions.geo import CITY, City
from blotter.models.bisection import CELL_SIDE, halve
from blotter.models.boundaries import DistrictMap
from blotter.operators.components import with_component
from blotter.operators.grid import CELL, encode_cell_id, expand_to_neighbours, with_cell
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import weighted_mode, get_first_per_group
from blotter.operators.series import apportion
from blotter.workspace import checkpoint, checkpoint_and_reset_stats

_ADJACENT_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))

# Fractions of a beat's load above which a position is a reporting desk and a cell is subdivided.
_DESK_SHARE, _BUSY_CELL_SHARE = 0.5, 0.1


def build_patrol_beats(
    records: DataFrame,
    districts: DataFrame,
    officers_per_beat: int = 25,
    city: City = CITY,
) -> DataFrame:
    """Assign every plot to a district and a beat, with one beat per ``officers_per_beat``.

    Each listed district with records gets one contiguous territory, which is recursively bisected
    with each region processed as a separate group. A plot is either a whole grid cell (null
    ``plot``) or one of the 64 sub-cells of a high-load cell, numbered in column-major order from
    the south-west.

    A single position with more than half a beat's records, such as a reporting desk, cannot be
    split or patrolled. Its records are counted in ``desk_count`` and ``beat_desk_count``. All
    others are counted in ``count`` and ``beat_count``, which is used to apportion ``beat_officers``.
    """
    cell_districts = DistrictMap.fit(
        records.join(districts, "pddistrict", "left_semi"), city
    ).cells
    positions = checkpoint(
        with_cell(records, city).groupBy(*CELL, "lon", "lat").count()
    )
    cell_counts = positions.groupBy(*CELL).agg(F.sum("count").alias("count"))
    cells = cell_districts.withColumnRenamed("predicted", "pddistrict").join(
        cell_counts, CELL, "left"
    )
    staffing = districts.selectExpr(
        "pddistrict",
        "greatest(officers, 0) AS officers",
        f"int(greatest(ceil(officers / {officers_per_beat}), 1)) AS beats",
    )
    cells = _make_territories_contiguous(cells.fillna(0, "count")).join(
        staffing, "pddistrict"
    )
    plots = _split_cells_into_plots(
        positions, checkpoint(cells.select(*CELL, "pddistrict", "beats")), city
    )

    beat_plots = checkpoint(plots.withColumn("beat", lit(1)))
    while not beat_plots.where("beats > 1").isEmpty():
        beat_plots = checkpoint(
            beat_plots.groupBy("pddistrict", "beat").applyInPandas(
                halve, beat_plots.schema
            )
        )

    beat_keys = ["pddistrict", "beat"]
    totals = (F.sum(name).alias(f"beat_{name}") for name in ("count", "desk_count"))
    beat_loads = (
        beat_plots.groupBy(*beat_keys).agg(*totals).join(staffing, "pddistrict")
    )
    beat_loads = beat_loads.withColumn("count", expr("greatest(beat_count, 1)"))
    allocations = apportion(
        beat_loads, ["pddistrict"], "officers", "beat", "beat_officers"
    )
    beat_plots = beat_plots.select(*beat_keys, *CELL, "plot", "count", "desk_count")
    return beat_plots.join(allocations.drop("count", "officers", "beats"), beat_keys)


def _split_cells_into_plots(
    positions: DataFrame, cells: DataFrame, city: City
) -> DataFrame:
    """Return lattice squares with their patrol and desk loads, subdividing high-load cells."""
    positions = positions.join(broadcast_if_small(cells, store=False), CELL)

    def with_target_load(baseline: DataFrame) -> DataFrame:
        target_loads = baseline.groupBy("pddistrict").agg(
            expr("sum(count) / max(beats) AS fair")
        )
        return positions.join(broadcast_if_small(target_loads), "pddistrict")

    # Zero out positions that exceed a whole beat's load so they do not inflate the target load.
    trimmed = with_target_load(positions).withColumn(
        "count", expr("if(count > fair, 0, count)")
    )
    desk_sql = f"if(beats > 1 AND count > greatest({_DESK_SHARE} * fair, 1), count, 0)"
    plots_per_degree = CELL_SIDE * city.cells_per_degree
    column, row = (
        f"pmod(floor({axis} * {plots_per_degree}), {CELL_SIDE})"
        for axis in ("lon", "lat")
    )
    loads = checkpoint(
        with_target_load(trimmed)
        .groupBy(*CELL, "fair", expr(f"int({column} * {CELL_SIDE} + {row}) AS part"))
        .agg(
            expr(f"sum(count - {desk_sql}) AS count"),
            expr(f"sum({desk_sql}) AS desk_count"),
        )
    )
    is_busy = expr(
        f"count(*) > 1 AND sum(count) > {_BUSY_CELL_SHARE} * greatest(max(fair), 50)"
    )
    plots = (
        cells.join(loads.groupBy(*CELL).agg(is_busy.alias("busy")), CELL, "left")
        .withColumn("parts", expr(f"if(busy, sequence(0, {CELL_SIDE**2 - 1}), NULL)"))
        .withColumn("plot", explode_outer("parts"))
    )
    plot_sum_sql = (
        "coalesce(sum({0}) FILTER (WHERE plot IS NULL OR plot = part), 0) AS {0}".format
    )
    return (
        plots.join(loads, CELL, "left")
        .groupBy(*cells.columns, "plot")
        .agg(expr(plot_sum_sql("count")), expr(plot_sum_sql("desk_count")))
        .selectExpr(
            "*",
            f"{CELL_SIDE}L * cell_x + coalesce(plot div {CELL_SIDE}, 0) AS x",
            f"{CELL_SIDE}L * cell_y + coalesce(plot % {CELL_SIDE}, 0) AS y",
            f"nvl2(plot, 1, {CELL_SIDE}) AS side",
        )
    )


def _make_territories_contiguous(cells: DataFrame) -> DataFrame:
    """Keep each district's highest-load component and reassign the rest to adjacent districts."""
    nodes = checkpoint(cells.withColumn("node", encode_cell_id()))
    neighbours = expand_to_neighbours(nodes, _ADJACENT_OFFSETS).selectExpr(
        *CELL, "pddistrict", "node AS other"
    )
    edges = nodes.join(neighbours, [*CELL, "pddistrict"])
    components = with_component(nodes, edges.select("node", "other"))

    component_loads = components.groupBy("pddistrict", "component").agg(
        F.sum("count").alias("load"), F.min("node").alias("name")
    )
    main_components = get_first_per_group(
        component_loads, ["pddistrict"], [desc("load"), "name"]
    )
    components = components.select(*CELL, "count", "component")
    cells = checkpoint(
        components.join(
            main_components.select("component", "pddistrict"), "component", "left"
        )
    )
    while not cells.where("pddistrict IS NULL").isEmpty():
        cells = checkpoint_and_reset_stats(_assign_orphan_components(cells))
    return cells.drop("component")


def _assign_orphan_components(cells: DataFrame) -> DataFrame:
    """Assign each orphan component to the district it shares the longest border with, if any."""
    assigned_cells = cells.where("pddistrict IS NOT NULL").selectExpr(
        *CELL, "pddistrict AS host"
    )
    new_districts = (
        cells.where("pddistrict IS NULL")
        .join(expand_to_neighbours(assigned_cells, _ADJACENT_OFFSETS), CELL)
        .groupBy("component", "host")
        .count()
        .groupBy("component")
        .agg(weighted_mode("host").alias("host"))
    )
    joined = cells.join(new_districts, "component", "left")
    return joined.withColumn("pddistrict", coalesce("pddistrict", "host")).drop("host")
