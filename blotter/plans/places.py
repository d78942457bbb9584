"""Geospatial analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import outbreaks, places
from blotter.plans import definitions as sql
from blotter.sources.tables import read_incidents, read_table


def area_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per weekday in each monitored area."""
    areas = read_table(spark, data_dir, "areas")
    return places.area_weekday_counts(read_incidents(spark, data_dir), areas)


AREA_WEEKDAY_COUNTS_SQL = f"""
SELECT area_id, w.dayofweek, area_name, count(r.dayofweek) AS count
FROM areas CROSS JOIN unnest({sql.WEEKDAY_LIST}) w(dayofweek)
LEFT JOIN {sql.RECORDS} r ON r.dayofweek = w.dayofweek AND {sql.IN_AREA}
GROUP BY 1, 2, 3
"""


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and top category per grid cell and year, for heat maps."""
    return places.heatmap(read_incidents(spark, data_dir))


GRID_HEATMAP_SQL = f"""
SELECT cell_x, cell_y, year, sum(n)::BIGINT AS count,
    first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM (
    SELECT cell_x, cell_y, year, category, count(*) AS n
    FROM {sql.RECORDS} WHERE placed GROUP BY ALL
)
GROUP BY 1, 2, 3
"""


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Getis-Ord Gi* hotspot z-score for every grid cell."""
    return places.hotspot_scores(read_incidents(spark, data_dir))


HOTSPOT_SCORES_SQL = f"""
WITH grid AS (
    SELECT i::INTEGER AS cell_x, j::INTEGER AS cell_y, count(placed) AS count
    FROM range(-61260, -61180) a(i) CROSS JOIN range(18850, 18910) b(j)
    LEFT JOIN {sql.RECORDS} ON placed AND cell_x = i AND cell_y = j GROUP BY 1, 2
)
SELECT a.cell_x, a.cell_y, a.count, sum(b.count)::BIGINT AS local_count,
    (local_count - count(*) * (SELECT avg(count) FROM grid))
        / nullif((SELECT stddev_pop(count) FROM grid), 0)
        / sqrt(count(*) * (4800 - count(*)) / 4799) AS score
FROM grid a JOIN grid b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
GROUP BY 1, 2, 3
"""


def nearest_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts and distances by recorded district and nearest station."""
    stations = read_table(spark, data_dir, "districts")
    return places.nearest_station_load(read_incidents(spark, data_dir), stations)


NEAREST_STATION_LOAD_SQL = f"""
WITH nearest AS (
    SELECT r.pddistrict, d.pddistrict AS nearest_district,
        {sql.metres("lon - station_x", "lat - station_y")} AS metres
    FROM (SELECT *, row_number() OVER () AS id FROM {sql.RECORDS} WHERE placed) r, districts d
    WHERE isfinite(station_x) AND isfinite(station_y)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, nearest_district) = 1
)
SELECT pddistrict, nearest_district, count(*) AS count, avg(metres) AS mean_metres,
    max(metres) AS max_metres
FROM nearest GROUP BY 1, 2
"""


def area_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each monitored area's 2017-2018 change and any displacement to its buffer zone."""
    areas = read_table(spark, data_dir, "areas")
    return places.area_displacement(read_incidents(spark, data_dir), areas)


_TO_AREA = sql.metres(
    "greatest(x_min - lon, lon - x_max, 0)", "greatest(y_min - lat, lat - y_max, 0)"
)
_ZONE_COUNTS = ", ".join(
    f"count(*) FILTER (zone = '{zone}' AND year = {year}) AS {zone}_{period}"
    for zone in ("inside", "ring", "rest")
    for period, year in (("before", 2017), ("after", 2018))
)
AREA_DISPLACEMENT_SQL = f"""
SELECT area_id, {_ZONE_COUNTS},
    inside_after / nullif(rest_after, 0) - inside_before / nullif(rest_before, 0) AS effect,
    (ring_after / nullif(rest_after, 0) - ring_before / nullif(rest_before, 0))
        / nullif(effect, 0) AS displacement
FROM (
    SELECT area_id, year,
        CASE WHEN {sql.IN_AREA} THEN 'inside' WHEN {_TO_AREA} <= 200 THEN 'ring' ELSE 'rest' END
    FROM areas LEFT JOIN (FROM {sql.RECORDS} WHERE placed AND year IN (2017, 2018)) ON true
    WHERE x_min < x_max AND y_min < y_max AND isfinite(x_min + x_max + y_min + y_max)
) zoned(area_id, year, zone)
GROUP BY 1
"""


def district_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records located outside their recorded district, with the distance to its boundary."""
    boundaries = read_table(spark, data_dir, "district_outlines")
    return places.boundary_audit(read_incidents(spark, data_dir), boundaries)


DISTRICT_BOUNDARY_AUDIT_SQL = f"""
WITH edges AS (
    SELECT pddistrict AS name, unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b
    FROM district_outlines
    WHERE len(vertices) >= 3
        AND len(list_filter(vertices, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(vertices)
),
points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, record_id, pddistrict, lon, lat
    FROM {sql.RECORDS} WHERE placed
),
holders AS (
    SELECT id, name FROM points JOIN edges ON least(a.y, b.y) <= lat AND lat < greatest(a.y, b.y)
    WHERE lon < a.x + (lat - a.y) * (b.x - a.x) / (b.y - a.y)
    GROUP BY ALL HAVING count(*) % 2 = 1
),
astray AS (
    SELECT * FROM points
    LEFT JOIN (SELECT id, min(name) AS located FROM holders GROUP BY 1) USING (id)
    WHERE (pddistrict = located) IS NOT TRUE
),
gaps AS (
    SELECT id, record_id, pddistrict, located,
        (lon - a.x) * 88000 AS px, (lat - a.y) * 111000 AS py,
        (b.x - a.x) * 88000 AS ex, (b.y - a.y) * 111000 AS ey,
        least(greatest((px * ex + py * ey) / nullif(ex * ex + ey * ey, 0), 0), 1) AS along
    FROM astray LEFT JOIN edges ON name = pddistrict
)
SELECT record_id, pddistrict, located,
    min(sqrt((px - along * ex) ** 2 + (py - along * ey) ** 2)) AS border_metres
FROM gaps GROUP BY id, record_id, pddistrict, located
"""


def space_time_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's location and recent time window that most exceeds its expected count."""
    return outbreaks.weekly_outbreaks(read_incidents(spark, data_dir))
