"""Clustering and pattern mining jobs: hotspots, density clusters, series and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import clusters, offences, repeats
from blotter.plans import definitions as sql
from blotter.sources.tables import read_incidents

_BURGLARIES = f"""
SELECT *, row_number() OVER (ORDER BY day, lon, lat) AS id
FROM (
    SELECT DISTINCT lon, lat, day, year, month FROM {sql.RECORDS}
    WHERE placed AND day IS NOT NULL AND category = 'BURGLARY'
)"""
_WITHIN_200_METRES = sql.metres("a.lon - b.lon", "a.lat - b.lat") + " <= 200"


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-count grid cells into hotspot regions."""
    return clusters.hotspot_regions(read_incidents(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE
cells AS (SELECT cell_x, cell_y, count(*) AS count FROM {sql.RECORDS} WHERE placed GROUP BY 1, 2),
nodes AS (
    SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS id
    FROM cells WHERE count >= (SELECT avg(count) FROM cells)
),
links AS (
    SELECT a.id AS a, b.id AS b FROM nodes a, nodes b
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
{sql.COMPONENT_LABELS_CTE}
SELECT n.cell_x, n.cell_y, n.count, r.cell_x AS region_x, r.cell_y AS region_y,
    count(*) OVER (PARTITION BY root) AS region_cells,
    (sum(n.count) OVER (PARTITION BY root))::BIGINT AS region_count
FROM nodes n JOIN labels USING (id) JOIN nodes r ON r.id = root
"""


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street-level theft clusters with DBSCAN, labelling scattered thefts as noise."""
    return clusters.density_clusters(read_incidents(spark, data_dir))


DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
sites AS (
    SELECT floor(lon * 10000)::INTEGER AS site_x, floor(lat * 10000)::INTEGER AS site_y,
        count(*) AS count, row_number() OVER (ORDER BY site_x, site_y) AS id
    FROM {sql.RECORDS} WHERE placed AND category = 'LARCENY/THEFT' GROUP BY 1, 2
),
near AS (
    SELECT a.id AS a, b.id AS b, b.count FROM sites a, sites b
    WHERE b.site_x BETWEEN a.site_x - 12 AND a.site_x + 12
        AND ((a.site_x - b.site_x) * 8.8) ** 2 + ((a.site_y - b.site_y) * 11.1) ** 2 <= 10000
),
nodes AS (
    SELECT a AS id FROM near GROUP BY a
    HAVING sum(count) >= 5 AND 2000 * sum(count) >= (SELECT sum(count) FROM sites)
),
links AS (SELECT a, b FROM near WHERE a IN (FROM nodes) AND b IN (FROM nodes)),
{sql.COMPONENT_LABELS_CTE},
chosen AS (SELECT a AS id, min(root) AS root FROM near JOIN labels ON labels.id = b GROUP BY a)
SELECT s.site_x, s.site_y, s.count,
    CASE WHEN s.id IN (FROM nodes) THEN 'core'
        WHEN root IS NULL THEN 'noise' ELSE 'border' END AS role,
    r.site_x AS cluster_x, r.site_y AS cluster_y
FROM sites s LEFT JOIN chosen USING (id) LEFT JOIN sites r ON r.id = root
"""


def near_repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of burglaries that follow a nearby burglary within a week."""
    return repeats.near_repeat_share(read_incidents(spark, data_dir))


NEAR_REPEAT_SHARE_SQL = f"""
WITH nodes AS ({_BURGLARIES})
SELECT a.year, a.month, count(DISTINCT a.id) AS events,
    count(DISTINCT a.id) FILTER ({_WITHIN_200_METRES}) AS near_repeats,
    count(DISTINCT a.id) FILTER (a.lon = b.lon AND a.lat = b.lat) AS same_place,
    near_repeats / events AS share
FROM nodes a LEFT JOIN nodes b ON b.day BETWEEN a.day - 7 AND a.day - 1
GROUP BY 1, 2
"""


def linked_burglary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link burglaries that are close in space and time into series for investigators."""
    return repeats.linked_series(read_incidents(spark, data_dir))


LINKED_BURGLARY_SERIES_SQL = f"""
WITH RECURSIVE
nodes AS ({_BURGLARIES}),
links AS (
    SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b ON b.day BETWEEN a.day - 7 AND a.day + 7
    WHERE {_WITHIN_200_METRES}
),
{sql.COMPONENT_LABELS_CTE}
SELECT min(day) AS first_date, arg_min(lon, id) AS first_x, arg_min(lat, id) AS first_y,
    max(day) AS last_date, count(*) AS events, count(DISTINCT (lon, lat)) AS places
FROM nodes JOIN labels USING (id) GROUP BY root HAVING count(*) >= 2
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories that frequently co-occur in the same incident."""
    return offences.frequent_category_sets(read_incidents(spark, data_dir))


FREQUENT_CATEGORY_SETS_SQL = """
WITH RECURSIVE
offences AS (
    SELECT DISTINCT incidntnum, category FROM incidents
    WHERE category IS NOT NULL AND NOT regexp_full_match(incidntnum, '0*')
),
total AS (SELECT count(DISTINCT incidntnum) AS n FROM offences),
items AS (
    SELECT *, count(*) OVER (PARTITION BY category) / n AS share FROM offences, total
),
subsets AS (
    SELECT incidntnum, [category] AS members, share AS by_chance FROM items
    UNION ALL
    SELECT incidntnum, list_append(members, category), by_chance * share
    FROM subsets JOIN items USING (incidntnum) WHERE category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= greatest(5, n / 1000)
)
SELECT array_to_string(members, '|') AS categories, len(members)::INTEGER AS size,
    count(*) AS support, count(*) / n / min(by_chance) AS lift
FROM subsets, total WHERE len(members) >= 2 GROUP BY members, n
"""
