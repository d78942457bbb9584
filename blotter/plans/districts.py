"""Jobs for district comparisons and staffing."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import districts
from blotter.plans import definitions as sql
from blotter.schema import WEEKDAYS
from blotter.sources.tables import read_incidents, read_table


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's records by hour, pivoted by weekday, for shift planning."""
    return districts.weekday_hour_matrix(read_incidents(spark, data_dir))


WEEKDAY_HOUR_MATRIX_SQL = f"""
SELECT pddistrict, hour,
    {", ".join(f"count(*) FILTER (dayofweek = '{day}') AS {day.lower()}" for day in WEEKDAYS)}
FROM {sql.RECORDS} WHERE hour IS NOT NULL AND dayofweek IN {sql.WEEKDAY_LIST} GROUP BY 1, 2
"""


def district_category_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct incidents by district, category and year, with all subtotals."""
    return districts.district_category_year_cube(read_incidents(spark, data_dir))


DISTRICT_CATEGORY_YEAR_CUBE_SQL = f"""
SELECT grouping(pddistrict, category, year)::INTEGER AS level, pddistrict, category, year,
    count(*) AS count, count(DISTINCT incidntnum) AS incident_numbers
FROM {sql.RECORDS} GROUP BY CUBE (pddistrict, category, year) HAVING count(*) > 0
"""


def safest_visit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's quietest and busiest three-hour windows on 15 December, for visitors."""
    return districts.quietest_and_busiest_hours(read_incidents(spark, data_dir))


SAFEST_VISIT_HOURS_SQL = f"""
WITH spans AS (
    SELECT pddistrict, h.hour AS start, count(*) AS count,
        count(*) FILTER ((r.hour - h.hour + 24) % 24 < 3) AS n
    FROM {sql.RECORDS} r, {sql.HOURS} h
    WHERE r.hour IS NOT NULL AND pddistrict IS NOT NULL
        AND date_text IN ('12/15/2015', '12/15/2016', '12/15/2017')
    GROUP BY 1, 2
)
SELECT pddistrict, count, first(start ORDER BY n, start) AS quiet_start, min(n) AS quiet_count,
    first(start ORDER BY n DESC, start) AS busy_start, max(n) AS busy_count
FROM spans GROUP BY 1, 2
"""


def patrol_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each district's officers to hours of the day in proportion to record counts."""
    districts_df = read_table(spark, data_dir, "districts")
    return districts.patrol_allocation(read_incidents(spark, data_dir), districts_df)


PATROL_ALLOCATION_SQL = f"""
WITH used AS (
    SELECT * FROM {sql.RECORDS} JOIN districts USING (pddistrict)
    WHERE hour IS NOT NULL AND officers > 0
),
quotas AS (
    SELECT pddistrict, officers, h.hour, count(*) FILTER (u.hour = h.hour) AS count,
        officers * count // count(*) AS whole, officers * count % count(*) AS remainder
    FROM used u, {sql.HOURS} h GROUP BY 1, 2, 3
)
SELECT pddistrict, hour, count,
    (whole + (row_number() OVER (PARTITION BY pddistrict ORDER BY remainder DESC, hour)
        <= officers - sum(whole) OVER (PARTITION BY pddistrict))::INTEGER)::INTEGER AS assigned,
    (SELECT category FROM used u
     WHERE u.pddistrict = q.pddistrict AND u.hour = q.hour AND category IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category
FROM quotas q
"""


def district_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top five categories, with the ratio of local to city-wide share."""
    return districts.top_categories(read_incidents(spark, data_dir))


DISTRICT_TOP_CATEGORIES_SQL = """
WITH counts AS (
    SELECT pddistrict, category, count(*) AS count FROM incidents
    WHERE pddistrict IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT pddistrict,
    row_number() OVER (PARTITION BY pddistrict ORDER BY count DESC, category)::INTEGER AS rank,
    category, count, count / sum(count) OVER (PARTITION BY pddistrict) AS share,
    share * sum(count) OVER () / sum(count) OVER (PARTITION BY category) AS quotient
FROM counts QUALIFY rank <= 5
"""


def district_yearly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly district rates: records per 1,000 residents, per officer, and arrest share."""
    districts_df = read_table(spark, data_dir, "districts")
    return districts.yearly_rates(read_incidents(spark, data_dir), districts_df)


DISTRICT_YEARLY_RATES_SQL = f"""
SELECT pddistrict, year, count(day) AS count,
    if(residents > 0, 1000 * count / residents, NULL) AS per_1000_residents,
    if(officers > 0, count / officers, NULL) AS per_officer,
    count(*) FILTER (resolution LIKE 'ARREST%') / nullif(count, 0) AS arrest_share
FROM (SELECT * FROM districts, {sql.YEARS}) LEFT JOIN {sql.RECORDS} USING (pddistrict, year)
GROUP BY pddistrict, year, residents, officers
"""
