"""Jobs that measure the data quality of raw records and repair recoverable errors."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import offences, quality
from blotter.maintenance.repair import repair
from blotter.plans import definitions as sql
from blotter.schema import TEXT_COLUMNS
from blotter.sources.tables import read_incidents


def date_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of slicing, splitting and parsing each distinct date string."""
    return quality.date_readings(read_incidents(spark, data_dir))


DATE_TEXT_READINGS_SQL = f"""
SELECT date_text, date_text[1:2] AS slice_month, date_text[7:10] AS slice_year,
    date_text[7:] AS tail_year, day AS parsed, {sql.MONTH_LABEL} AS month_label,
    {sql.SPLIT_YEAR} AS split_year, count(*) AS count
FROM {sql.RECORDS} GROUP BY ALL
"""


def time_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hour extracted by slicing, splitting and parsing each distinct time string."""
    return quality.time_readings(read_incidents(spark, data_dir))


TIME_TEXT_READINGS_SQL = f"""
SELECT time_text, time_text[1:2] AS slice_hour, hour AS parsed_hour,
    {sql.HOUR_LABEL} AS hour_label, count(*) AS count
FROM {sql.RECORDS} GROUP BY ALL
"""


def monthly_variant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly counts for 2015 to 2018 across the date extraction methods."""
    return quality.reconcile_monthly_counts(read_incidents(spark, data_dir))


MONTHLY_VARIANT_RECONCILIATION_SQL = f"""
SELECT m.year, m.month,
    count(*) FILTER (
        date_text[1:2] = printf('%02d', m.month) AND date_text[7:10] = m.year::TEXT
    ) AS by_slice,
    count(*) FILTER (split_month = m.month AND split_year = m.year) AS by_split,
    count(*) FILTER (r.month = m.month AND r.year = m.year) AS by_parse,
    by_slice = by_split AND by_split = by_parse AS agree
FROM {sql.MONTHS} m
LEFT JOIN (
    SELECT *, {sql.SPLIT_MONTH} AS split_month, {sql.SPLIT_YEAR} AS split_year FROM {sql.RECORDS}
) r ON true
GROUP BY 1, 2
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column: null, blank and distinct counts, maximum length and mode."""
    return quality.column_profile(read_incidents(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {column} AS value, count(*) AS n FROM incidents WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
    )
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_rows,
        count(*) FILTER (trim({column}, ' ') = '') AS blank_rows,
        count(DISTINCT {column}) AS distinct_values, max(length({column}))::INTEGER AS max_length,
        (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_rows
    FROM incidents
    )""" for column in TEXT_COLUMNS)


def collapse_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offence rows to one row per incident, for incident-level counts."""
    return offences.collapse_to_incidents(read_incidents(spark, data_dir))


COLLAPSE_TO_INCIDENTS_SQL = f"""
SELECT incidntnum, count(*) AS count, count(DISTINCT row({sql.TEXT_COLUMN_LIST}, record_id)) AS offences,
    string_agg(DISTINCT category, '|' ORDER BY category) AS categories,
    min(day) AS first_date, max(day) AS last_date,
    count(*) FILTER (resolution LIKE 'ARREST%') > 0 AS arrested
FROM {sql.RECORDS}
WHERE NOT regexp_full_match(incidntnum, '0*')
GROUP BY incidntnum
"""


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate offences filed under different incident numbers."""
    return offences.duplicate_reports(read_incidents(spark, data_dir))


DUPLICATE_REPORTS_SQL = f"""
SELECT address, day, time_text, category, descript, count(DISTINCT incidntnum) AS incidents,
    count(*) AS count, min(incidntnum) AS first_number, max(incidntnum) AS last_number
FROM {sql.RECORDS}
WHERE NOT regexp_full_match(incidntnum, '0*') AND day + clock IS NOT NULL
    AND address || category || descript IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT incidntnum) > 1
"""


def repair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with recoverable errors fixed and the names of the changed columns."""
    return repair(read_incidents(spark, data_dir))
