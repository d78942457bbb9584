"""Spatial analyses of records by monitored area, grid cell, hotspot and station."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    stddev_pop,
    try_divide,
    year,
)

from blotter.functions.geo import CITY, City
from blotter.functions.temporal import parse_date
from blotter.operators.grid import (
    CELL,
    generate_all_cells,
    join_areas,
    join_areas_within,
    join_nearest,
    expand_to_neighbours,
    with_cell,
)
from blotter.operators.outlines import (
    extract_polygon_edges,
    with_border_distance,
    with_containing_polygon,
)
from blotter.operators.ranking import weighted_mode
from blotter.operators.typed import (
    filter_by_year_range,
    filter_within_city,
    with_coordinates,
)
from blotter.schema import WEEKDAYS
from blotter.workspace import checkpoint


def area_weekday_counts(
    records: DataFrame, areas: DataFrame, city: City = CITY
) -> DataFrame:
    """Count records per area and ``dayofweek``, including zero counts. Areas may overlap."""
    points = with_coordinates(records.filter(col("dayofweek").isin(*WEEKDAYS)))
    counts = join_areas(points, areas, city).groupBy("area_id", "dayofweek").count()
    return (
        areas.select(
            "area_id", explode(lit(list(WEEKDAYS))).alias("dayofweek"), "area_name"
        )
        .join(counts, ["area_id", "dayofweek"], "left")
        .fillna(0, "count")
    )


def area_displacement(
    records: DataFrame,
    areas: DataFrame,
    before: tuple[date, date] = (date(2017, 1, 1), date(2017, 12, 31)),
    after: tuple[date, date] = (date(2018, 1, 1), date(2018, 12, 31)),
    buffer_metres: float = 200,
    city: City = CITY,
) -> DataFrame:
    """Measure each area's change in records between two periods and any displacement nearby.

    Only areas with finite, ordered bounds are included. For both periods, records are counted
    ``inside`` the area, in the buffer ``ring`` around it and in the ``rest`` of the city.
    ``effect`` is the change in the ratio of inside to rest. ``displacement`` is the same change for
    the ring, divided by the effect (Bowers and Johnson's weighted displacement quotient), so -1
    means a decrease was fully offset by an increase in the ring. Division by zero returns null.
    """
    periods = {"before": before, "after": after}
    years = [day.year for day in (*before, *after)]
    points = filter_within_city(
        filter_by_year_range(records, min(years), max(years)), city
    ).select(
        "lon",
        "lat",
        *(
            col("day").between(*date_range).alias(name)
            for name, date_range in periods.items()
        ),
    )
    is_finite = (
        "greatest(abs(x_min), abs(x_max), abs(y_min), abs(y_max)) < double('inf')"
    )
    valid_areas = areas.filter(f"x_min < x_max AND y_min < y_max AND {is_finite}")

    # Add the whole city as an area with a null ID, so the same scan also produces citywide totals.
    city_bounds = {name: lit(value) for name, value in vars(city.bounds).items()}
    areas_with_city = valid_areas.unionByName(
        records.sparkSession.range(1).withColumns(city_bounds), True
    )
    zone_filters = {"inside": "inside", "ring": "NOT inside"}
    count_exprs = [
        f"count_if({zone_filters[z]} AND {p}) AS {z}_{p}"
        for z, p in product(zone_filters, periods)
    ]
    matched_points = join_areas_within(points, areas_with_city, buffer_metres, city)
    counts = checkpoint(matched_points.groupBy("area_id").agg(*map(expr, count_exprs)))
    result = valid_areas.select("area_id").join(counts, "area_id", "left").fillna(0)
    for period in periods:
        city_total = (
            counts.filter("area_id IS NULL").select(f"inside_{period}").scalar()
        )
        rest_count = coalesce(city_total, lit(0)) - expr(
            f"inside_{period} + ring_{period}"
        )
        result = result.withColumn(f"rest_{period}", rest_count)
    ratio_change_sql = (
        "try_divide({0}_after, rest_after) - try_divide({0}_before, rest_before)".format
    )
    result = result.withColumn("effect", expr(ratio_change_sql("inside")))
    return result.withColumn(
        "displacement", try_divide(expr(ratio_change_sql("ring")), "effect")
    )


def boundary_audit(
    records: DataFrame, polygons: DataFrame, city: City = CITY
) -> DataFrame:
    """Find in-city records whose position is outside the polygon of their reporting district.

    ``located`` is the district that contains the record, if any. ``border_metres`` is the distance
    to the reporting district's boundary, or null if that district has no polygon.
    """
    edges = checkpoint(
        extract_polygon_edges(polygons.selectExpr("pddistrict AS name", "vertices"))
    )
    points = filter_within_city(records, city).select(
        "record_id", "pddistrict", "lon", "lat"
    )
    mismatched = with_containing_polygon(points, edges, city).filter(
        "(pddistrict = located) IS NOT TRUE"
    )
    with_distance = with_border_distance(mismatched, edges, "pddistrict", city)
    return with_distance.select("record_id", "pddistrict", "located", "border_metres")


def heatmap(records: DataFrame, city: City = CITY) -> DataFrame:
    """Return the count and top category per grid cell and year. Invalid dates get a null year."""
    return (
        with_cell(records, city)
        .groupBy(*CELL, year(parse_date("date_text")).alias("year"), "category")
        .count()
        .groupBy(*CELL, "year")
        .agg(
            F.sum("count").alias("count"),
            weighted_mode("category").alias("top_category"),
        )
    )


def hotspot_scores(records: DataFrame, city: City = CITY) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic for every grid cell, including empty ones.

    ``score`` is the z-score of the total count in a cell and its adjacent cells, relative to a
    uniform distribution. It is null if all cells have the same count.
    """
    columns, rows = city.cell_columns, city.cell_rows
    num_cells = len(columns) * len(rows)
    counts = with_cell(records, city).groupBy(*CELL).count()
    grid = checkpoint(
        generate_all_cells(records.sparkSession, city)
        .join(counts, CELL, "left")
        .fillna(0)
    )
    neighbourhoods = (
        expand_to_neighbours(grid)
        .filter(f"cell_x BETWEEN {columns[0]} AND {columns[-1]}")
        .filter(f"cell_y BETWEEN {rows[0]} AND {rows[-1]}")
        .groupBy(*CELL)
        .agg(
            expr("sum(count) FILTER (WHERE dx = 0 AND dy = 0)").alias("count"),
            F.sum("count").alias("local_count"),
            count("*").alias("cells"),
        )
    )
    mean, stddev = (grid.agg(agg_fn("count")).scalar() for agg_fn in (avg, stddev_pop))
    excess = col("local_count") - col("cells") * mean
    standard_error = stddev * expr(
        f"sqrt(try_divide(cells * ({num_cells} - cells), {num_cells - 1}))"
    )
    return neighbourhoods.withColumn("score", try_divide(excess, standard_error)).drop(
        "cells"
    )


def nearest_station_load(
    records: DataFrame, districts: DataFrame, city: City = CITY
) -> DataFrame:
    """Count records by reporting district and by the district of the nearest station.

    ``mean_metres`` and ``max_metres`` summarise the distances to that nearest station.
    """
    stations = districts.selectExpr(
        "pddistrict AS site", "station_x AS site_x", "station_y AS site_y"
    ).filter("abs(site_x) < double('inf') AND abs(site_y) < double('inf')")
    return (
        join_nearest(filter_within_city(records, city), stations, city)
        .groupBy("pddistrict", col("site").alias("nearest_district"))
        .agg(
            count("*").alias("count"),
            avg("metres").alias("mean_metres"),
            F.max("metres").alias("max_metres"),
        )
    )
