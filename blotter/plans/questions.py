"""One job per standard question, plus drill-down, charting, SQL and export jobs."""

from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import charts, questions, statements
from blotter.operators import ranking
from blotter.operators.custom import count_by_functions
from blotter.operators.tally import Tally
from blotter.operators.typed import with_date_columns, with_time_columns
from blotter.plans import definitions as sql
from blotter.schema import TEXT_COLUMNS
from blotter.sources.local import collect_to_pandas
from blotter.sources.tables import read_incidents
from blotter.sources.views import run_sql


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with typed date, month, year, time and hour columns."""
    return with_time_columns(
        with_date_columns(read_incidents(spark, data_dir).select(*TEXT_COLUMNS))
    )


DERIVE_COLUMNS_SQL = f"""
SELECT {sql.TEXT_COLUMN_LIST}, day AS incidentdate, month, year, DATE '1970-01-01' + clock AS incidenttime, hour
FROM {sql.RECORDS}
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category, sorted by count descending."""
    return questions.category_counts().over(read_incidents(spark, data_dir))


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per district, sorted by count descending."""
    return questions.district_counts().over(read_incidents(spark, data_dir))


DISTRICT_COUNTS_SQL = """
SELECT pddistrict, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def weekday_area_by_year_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Sunday records in the wide downtown bounding box by year and month-day substrings."""
    return questions.weekday_area_by_year_day().over(read_incidents(spark, data_dir))


WEEKDAY_AREA_BY_YEAR_DAY_SQL = f"""
SELECT date_text[7:] AS year, date_text[1:5] AS date, count(*) AS count
FROM {sql.RECORDS}
WHERE dayofweek = 'Sunday' AND {sql.IN_BOX_B_WIDE}
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""


def weekday_area_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Sunday records in the downtown bounding box by calendar date."""
    return questions.weekday_area_by_date().over(read_incidents(spark, data_dir))


WEEKDAY_AREA_BY_DATE_SQL = f"""
SELECT day AS incidentdate, dayofweek, count(*) AS count
FROM {sql.RECORDS}
WHERE dayofweek = 'Sunday' AND {sql.IN_BOX_A}
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST
"""


def monthly_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month from 2015 to 2018, using date substrings."""
    return questions.monthly_counts_text().over(read_incidents(spark, data_dir))


MONTHLY_COUNTS_TEXT_SQL = """
SELECT date_text[1:2] AS month, date_text[7:10] AS year, count(*) AS count
FROM incidents
WHERE date_text[7:10] IN ('2015', '2016', '2017', '2018')
GROUP BY 1, 2 ORDER BY 2, 1
"""


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts per month from 2015 to 2018, using date substrings."""
    return questions.monthly_category_counts().over(read_incidents(spark, data_dir))


MONTHLY_CATEGORY_COUNTS_SQL = """
SELECT date_text[7:] AS year, date_text[1:2] AS month, count(*) AS count
FROM incidents
WHERE category = 'LARCENY/THEFT' AND date_text[7:] IN ('2015', '2016', '2017', '2018')
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per calendar month from 2015 to 2018, using parsed dates."""
    return questions.monthly_counts().over(read_incidents(spark, data_dir))


MONTHLY_COUNTS_SQL = f"""
SELECT year, month, count(*) AS count
FROM {sql.RECORDS}
WHERE year BETWEEN 2015 AND 2018
GROUP BY 1, 2 ORDER BY 1, 2
"""


def months_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month after 2014, sorted by count ascending."""
    return questions.months_by_volume().over(read_incidents(spark, data_dir))


MONTHS_BY_VOLUME_SQL = f"""
SELECT {sql.MONTH_LABEL} AS month, count(*) AS count
FROM incidents
WHERE {sql.SPLIT_YEAR} > 2014
GROUP BY 1 ORDER BY 2, 1
"""


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour of day."""
    return questions.hourly_counts().over(read_incidents(spark, data_dir))


HOURLY_COUNTS_SQL = """
SELECT time_text[1:2] AS hour, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def holiday_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour on 25 December, across all years."""
    return questions.holiday_hourly_counts().over(read_incidents(spark, data_dir))


HOLIDAY_HOURLY_COUNTS_SQL = """
SELECT time_text[1:2] AS hour, count(*) AS count
FROM incidents
WHERE date_text[1:6] = '12/25/'
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def holiday_span_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour for each of 31 December and 1 January, across all years."""
    return questions.holiday_span_hourly_counts().over(read_incidents(spark, data_dir))


HOLIDAY_SPAN_HOURLY_COUNTS_SQL = """
SELECT time_text[1:2] AS hour, date_text[1:5] AS date_in_year, count(*) AS count
FROM incidents
WHERE date_text[1:6] IN ('12/31/', '01/01/')
GROUP BY 1, 2 ORDER BY 2 DESC, 1 NULLS FIRST
"""


def date_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour on 15 December in each of 2015, 2016 and 2017."""
    return questions.date_hourly_counts().over(read_incidents(spark, data_dir))


DATE_HOURLY_COUNTS_SQL = f"""
SELECT hour, date_text AS date, count(*) AS count
FROM {sql.RECORDS}
WHERE date_text IN ('12/15/2015', '12/15/2016', '12/15/2017')
GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
"""


def hours_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour on 15 December 2017, sorted by count ascending."""
    return questions.hours_by_volume().over(read_incidents(spark, data_dir))


HOURS_BY_VOLUME_SQL = f"""
SELECT {sql.HOUR_LABEL} AS hour, count(*) AS count
FROM incidents
WHERE date_text = '12/15/2017'
GROUP BY 1 ORDER BY 2, 1 NULLS LAST
"""


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three districts by record count."""
    return questions.top_districts().over(read_incidents(spark, data_dir))


TOP_DISTRICTS_SQL = f"{DISTRICT_COUNTS_SQL} LIMIT 3"


def district_category_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by category and hour across the three central districts."""
    return questions.district_category_hour_counts().over(
        read_incidents(spark, data_dir)
    )


DISTRICT_CATEGORY_HOUR_COUNTS_SQL = f"""
SELECT category, hour, count(*) AS count
FROM {sql.RECORDS}
WHERE pddistrict IN ('SOUTHERN', 'MISSION', 'NORTHERN')
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def top_district_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by category and hour across the top three districts by record count."""
    return questions.top_district_drilldown(read_incidents(spark, data_dir))


TOP_DISTRICT_DRILLDOWN_SQL = f"""
SELECT category, hour, count(*) AS count
FROM {sql.RECORDS} r
SEMI JOIN ({TOP_DISTRICTS_SQL}) t ON r.pddistrict IS NOT DISTINCT FROM t.pddistrict
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def top_k_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three district names ranked by record count, for downstream filters."""
    return ranking.get_top_keys(read_incidents(spark, data_dir), "pddistrict", 3)


TOP_K_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, pddistrict NULLS LAST)::INTEGER AS rank, pddistrict
FROM ({TOP_DISTRICTS_SQL}) ORDER BY 1
"""


def within_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the top three districts by record count."""
    return ranking.within_top_groups(read_incidents(spark, data_dir), "pddistrict", 3)


WITHIN_TOP_GROUPS_SQL = f"""
SELECT * FROM incidents r
SEMI JOIN ({TOP_DISTRICTS_SQL}) t ON r.pddistrict IS NOT DISTINCT FROM t.pddistrict
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four standard bar charts' data exactly as plotting tools receive it in pandas."""
    series = charts.chart_series(read_incidents(spark, data_dir))
    chart_pdfs = (
        bars.assign(chart=name) for name, bars in charts.local_charts(series).items()
    )
    pdf = pd.concat(chart_pdfs)[series.columns].sort_values(["chart", "position"])
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), series.schema
    )


CHART_SERIES_SQL = f"""
WITH bars(chart, descending, label, count) AS (
    SELECT 'category_counts', true, * FROM ({CATEGORY_COUNTS_SQL})
    UNION ALL SELECT 'district_counts', true, * FROM ({DISTRICT_COUNTS_SQL})
    UNION ALL SELECT 'months_by_volume', false, * FROM ({MONTHS_BY_VOLUME_SQL})
    UNION ALL SELECT 'hours_by_volume', false, * FROM ({HOURS_BY_VOLUME_SQL})
)
SELECT chart,
    row_number() OVER (
        PARTITION BY chart ORDER BY if(descending, -count, count), label NULLS LAST
    )::INTEGER AS position,
    label, count, if(descending, log10(count), count) AS height
FROM bars ORDER BY 1, 2
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts by district and resolution, using parameterised SQL on the records view."""
    statement = """
        SELECT pddistrict, resolution, count(*) AS count
        FROM incident_records
        WHERE category = :category
        GROUP BY pddistrict, resolution
    """
    return run_sql(
        read_incidents(spark, data_dir), statement, {"category": questions.THEFT}
    )


SQL_QUERY_SQL = """
SELECT pddistrict, resolution, count(*) AS count
FROM incidents WHERE category = 'LARCENY/THEFT' GROUP BY 1, 2
"""


def typed_sql_view(spark: SparkSession, data_dir: str, **parameters: Any) -> DataFrame:
    """Aggregate downtown thefts by month and hour, using parameterised SQL on the typed view."""
    bind_values = statements.bindings(**parameters)
    return run_sql(
        read_incidents(spark, data_dir), statements.AREA_MONTH_HOURS, bind_values
    )


TYPED_SQL_VIEW_SQL = f"""
SELECT year, month, hour, count(*) AS count, min(day) AS first_date, avg(lon) AS mean_lon,
    avg(lat) AS mean_lat
FROM {sql.RECORDS}
WHERE {sql.IN_BOX_A} AND year BETWEEN 2015 AND 2018 AND category = 'LARCENY/THEFT'
    AND pddistrict IN ('SOUTHERN', 'MISSION', 'NORTHERN')
GROUP BY 1, 2, 3
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary typed records from 2015 to 2018 to spot-check the derived columns."""
    return questions.preview(read_incidents(spark, data_dir).select(*TEXT_COLUMNS))


def export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by district and category exactly as local tools receive them in pandas."""
    counts = Tally.by("pddistrict", "category").over(read_incidents(spark, data_dir))
    return spark.createDataFrame(
        pa.Table.from_pandas(collect_to_pandas(counts)), counts.schema
    )


EXPORT_COUNTS_SQL = (
    "SELECT pddistrict, category, count(*) AS count FROM incidents GROUP BY 1, 2"
)


def udf_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by month and hour, extracted from the raw strings with Python UDFs."""

    def extract_month(text: str | None) -> str | None:
        fields = (text or "").split("/")
        return f"{fields[0]}/{fields[2]}" if len(fields) > 2 else None

    def extract_hour(text: str | None) -> str | None:
        return text and text.partition(":")[0]

    keys = {"month": (extract_month, "date_text"), "hour": (extract_hour, "time_text")}
    return count_by_functions(read_incidents(spark, data_dir), keys)


UDF_COLUMN_SQL = f"""
SELECT {sql.MONTH_LABEL} AS month, {sql.HOUR_LABEL} AS hour, count(*) AS count
FROM incidents GROUP BY 1, 2
"""
