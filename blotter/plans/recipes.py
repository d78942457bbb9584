"""Common ad hoc queries. Each demonstrates one building block and is meant to be adapted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, month, year

from blotter.analyses.questions import CENTRAL_DISTRICTS, THEFT, is_on_weekday_in_box
from blotter.functions import temporal, text
from blotter.functions.geo import DOWNTOWN_A, DOWNTOWN_B
from blotter.operators.tally import Tally, top_groups_spec, smallest_first
from blotter.plans import definitions as sql
from blotter.schema import TEXT_COLUMNS
from blotter.sources.tables import read_incidents
from blotter.sources.views import DEFAULT_VIEW, register_view, run_sql

# Projections and filters


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve published columns in their published order."""
    return read_incidents(spark, data_dir).select(*TEXT_COLUMNS)


SELECT_COLUMNS_SQL = f"SELECT {sql.TEXT_COLUMN_LIST} FROM incidents"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that exactly match the theft category."""
    return read_incidents(spark, data_dir).filter(col("category") == THEFT)


FILTER_EQUALS_SQL = "SELECT * FROM incidents WHERE category = 'LARCENY/THEFT'"


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records strictly inside the downtown bounding box."""
    in_bbox = DOWNTOWN_A.holds(text.to_number("x"), text.to_number("y"))
    return read_incidents(spark, data_dir).filter(in_bbox)


FILTER_BBOX_SQL = (
    f"SELECT {sql.TEXT_COLUMN_LIST}, record_id FROM {sql.RECORDS} WHERE {sql.IN_BOX_A}"
)


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose year field is greater than 2014."""
    return read_incidents(spark, data_dir).filter(
        temporal.split_year("date_text") > 2014
    )


FILTER_THRESHOLD_SQL = f"SELECT * FROM incidents WHERE {sql.SPLIT_YEAR} > 2014"


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records in the three central districts."""
    return read_incidents(spark, data_dir).filter(
        col("pddistrict").isin(*CENTRAL_DISTRICTS)
    )


FILTER_IN_LIST_SQL = """
SELECT * FROM incidents WHERE pddistrict IN ('SOUTHERN', 'MISSION', 'NORTHERN')
"""


def filter_like_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records dated 25 December of any year."""
    return read_incidents(spark, data_dir).filter(
        temporal.on_annual_days("date_text", ["12/25"])
    )


FILTER_LIKE_PREFIX_SQL = "SELECT * FROM incidents WHERE date_text[1:6] = '12/25/'"


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Sunday records inside the ``DOWNTOWN_B`` bounding box, bounds inclusive."""
    return read_incidents(spark, data_dir).filter(
        is_on_weekday_in_box("Sunday", DOWNTOWN_B)
    )


FILTER_AND_SQL = f"""
SELECT {sql.TEXT_COLUMN_LIST}, record_id FROM {sql.RECORDS} WHERE dayofweek = 'Sunday' AND {sql.IN_BOX_B}
"""


def filter_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records dated 31 December or 1 January of any year."""
    is_year_boundary = temporal.on_annual_days("date_text", ["12/31", "01/01"])
    return read_incidents(spark, data_dir).filter(is_year_boundary)


FILTER_OR_SQL = "SELECT * FROM incidents WHERE date_text[1:6] IN ('12/31/', '01/01/')"

# SQL queries on the temp view


def temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the records as a temp view and return its contents."""
    register_view(read_incidents(spark, data_dir))
    return spark.table(DEFAULT_VIEW)


TEMP_VIEW_SQL = SELECT_COLUMNS_SQL


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each date into month-day and year. An alias may reuse its source column's name."""
    statement = """
        SELECT incidntnum, left(date_text, 5) AS date_text, substr(date_text, 7) AS year
        FROM incident_records
    """
    return run_sql(read_incidents(spark, data_dir), statement)


PROJECT_ALIAS_SQL = """
SELECT incidntnum, i.date_text[1:5] AS date_text, i.date_text[7:] AS year FROM incidents i
"""


def cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrests by district and weekday, using a common table expression."""
    statement = """
        WITH arrests AS (SELECT * FROM incident_records WHERE startswith(resolution, :outcome))
        SELECT pddistrict, dayofweek, count(*) AS count FROM arrests GROUP BY ALL
    """
    return run_sql(read_incidents(spark, data_dir), statement, {"outcome": "ARREST"})


CTE_SQL = """
SELECT pddistrict, dayofweek, count(*) AS count
FROM incidents WHERE resolution LIKE 'ARREST%' GROUP BY 1, 2
"""


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by district and year, filtering to 2015 to 2018 after aggregation."""
    spec = Tally(
        {"pddistrict": "pddistrict", "year": temporal.split_year("date_text")},
        having=col("year").between(2015, 2018),
    )
    return spec.over(read_incidents(spark, data_dir))


FILTER_HAVING_SQL = f"""
SELECT pddistrict, {sql.SPLIT_YEAR} AS year, count(*) AS count
FROM incidents GROUP BY 1, 2 HAVING year BETWEEN 2015 AND 2018
"""


def count_by_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by weekday and resolution, using GROUP BY ordinals."""
    statement = """
        SELECT dayofweek, resolution, count(*) AS count FROM incident_records GROUP BY 1, 2
    """
    return run_sql(read_incidents(spark, data_dir), statement)


COUNT_BY_ORDINAL_SQL = (
    "SELECT dayofweek, resolution, count(*) AS count FROM incidents GROUP BY ALL"
)


def sort_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort time strings by count descending, using ORDER BY ordinals, to expose rounding bias."""
    statement = """
        SELECT time_text, count(*) AS count FROM incident_records
        GROUP BY time_text ORDER BY 2 DESC, 1 NULLS LAST
    """
    return run_sql(read_incidents(spark, data_dir), statement)


SORT_ORDINAL_SQL = """
SELECT time_text, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

# Grouping and sorting


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw ``dayofweek`` value."""
    return Tally.by("dayofweek").over(read_incidents(spark, data_dir))


COUNT_BY_KEY_SQL = "SELECT dayofweek, count(*) AS count FROM incidents GROUP BY 1"


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category and resolution."""
    return Tally.by("category", "resolution").over(read_incidents(spark, data_dir))


COUNT_BY_KEYS_SQL = (
    "SELECT category, resolution, count(*) AS count FROM incidents GROUP BY 1, 2"
)


def count_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category and arrest flag."""
    spec = Tally({"category": "category", "arrested": text.is_arrest()})
    return spec.over(read_incidents(spark, data_dir))


COUNT_BY_EXPRESSION_SQL = """
SELECT category, coalesce(resolution LIKE 'ARREST%', false) AS arrested, count(*) AS count
FROM incidents GROUP BY 1, 2
"""


def sort_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per resolution, sorted by count descending."""
    return top_groups_spec("resolution").over(read_incidents(spark, data_dir))


SORT_COUNT_DESC_SQL = """
SELECT resolution, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def sort_count_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category, sorted by count ascending to surface misspellings."""
    spec = Tally.by("category", order=smallest_first("category"))
    return spec.over(read_incidents(spark, data_dir))


SORT_COUNT_ASC_SQL = """
SELECT category, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 2, 1 NULLS LAST
"""


def sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per district and resolution, sorted alphabetically."""
    keys = ("pddistrict", "resolution")
    return Tally.by(*keys, order=keys).over(read_incidents(spark, data_dir))


SORT_KEYS_SQL = """
SELECT pddistrict, resolution, count(*) AS count
FROM incidents GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per year and category, sorted by year descending, then category ascending."""
    spec = Tally(
        {"year": temporal.split_year("date_text"), "category": "category"},
        order=[desc("year"), "category"],
    )
    return spec.over(read_incidents(spark, data_dir))


SORT_MIXED_SQL = f"""
SELECT {sql.SPLIT_YEAR} AS year, category, count(*) AS count
FROM incidents GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST, 2 NULLS FIRST
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three addresses by record count, without a global sort."""
    return top_groups_spec("address", 3).over(read_incidents(spark, data_dir))


TOP_K_SQL = """
SELECT address, count(*) AS count FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 3
"""

# Parsing dates, times and numbers


def substring_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month-day and hour across all years, using fixed-position substrings."""
    keys = {
        "month_day": temporal.slice_month_day("date_text"),
        "hour": temporal.slice_hour("time_text"),
    }
    return Tally(keys).over(read_incidents(spark, data_dir))


SUBSTRING_FIXED_SQL = """
SELECT date_text[1:5] AS month_day, time_text[1:2] AS hour, count(*) AS count
FROM incidents GROUP BY 1, 2
"""


def substring_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per date string suffix, exposing any trailing characters after the year."""
    return Tally({"year": temporal.tail_year("date_text")}).over(
        read_incidents(spark, data_dir)
    )


SUBSTRING_TAIL_SQL = (
    "SELECT date_text[7:] AS year, count(*) AS count FROM incidents GROUP BY 1"
)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per calendar day. Invalid dates are grouped under null."""
    spec = Tally(
        {"incidentdate": temporal.parse_date("date_text")}, precount=["date_text"]
    )
    return spec.over(read_incidents(spark, data_dir))


PARSE_DATE_SQL = (
    f"SELECT day AS incidentdate, count(*) AS count FROM {sql.RECORDS} GROUP BY 1"
)


def month_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month of year, across all years."""
    spec = Tally(
        {"month": month(temporal.parse_date("date_text"))}, precount=["date_text"]
    )
    return spec.over(read_incidents(spark, data_dir))


MONTH_OF_SQL = f"SELECT month, count(*) AS count FROM {sql.RECORDS} GROUP BY 1"


def year_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per calendar year."""
    spec = Tally(
        {"year": year(temporal.parse_date("date_text"))}, precount=["date_text"]
    )
    return spec.over(read_incidents(spark, data_dir))


YEAR_OF_SQL = f"SELECT year, count(*) AS count FROM {sql.RECORDS} GROUP BY 1"


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per minute of day. Invalid times are grouped under null."""
    spec = Tally(
        {"incidenttime": temporal.parse_time("time_text")}, precount=["time_text"]
    )
    return spec.over(read_incidents(spark, data_dir))


PARSE_TIME_SQL = f"""
SELECT DATE '1970-01-01' + clock AS incidenttime, count(*) AS count FROM {sql.RECORDS} GROUP BY 1
"""


def hour_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per parsed hour of day."""
    spec = Tally({"hour": temporal.parse_hour("time_text")}, precount=["time_text"])
    return spec.over(read_incidents(spark, data_dir))


HOUR_OF_SQL = f"SELECT hour, count(*) AS count FROM {sql.RECORDS} GROUP BY 1"


def split_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw day-of-month field, to check for a spike on the first of the month."""
    spec = Tally({"day_of_month": text.split_field("date_text", "/", 1)})
    return spec.over(read_incidents(spark, data_dir))


SPLIT_FIELD_SQL = """
SELECT string_split(date_text, '/')[2] AS day_of_month, count(*) AS count FROM incidents GROUP BY 1
"""


def concat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per weekday-hour label, e.g. ``Friday 18`` (null if either part is null)."""
    label = text.concat_fields(" ", "dayofweek", temporal.hour_label("time_text"))
    return Tally({"week_hour": label}).over(read_incidents(spark, data_dir))


CONCAT_FIELDS_SQL = f"""
SELECT dayofweek || ' ' || {sql.HOUR_LABEL} AS week_hour, count(*) AS count
FROM incidents GROUP BY 1
"""


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per coordinate pair. Non-numeric and non-finite coordinates become null."""
    spec = Tally({"lon": text.to_number("x"), "lat": text.to_number("y")})
    return spec.over(read_incidents(spark, data_dir))


CAST_NUMERIC_SQL = f"""
SELECT if(isfinite(lon), lon, NULL) AS lon, if(isfinite(lat), lat, NULL) AS lat, count(*) AS count
FROM {sql.RECORDS} GROUP BY 1, 2
"""


def month_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month/year label split from the date string, with no year filter."""
    spec = Tally({"month": temporal.month_label("date_text")}, precount=["date_text"])
    return spec.over(read_incidents(spark, data_dir))


MONTH_YEAR_LABEL_SQL = f"""
SELECT {sql.MONTH_LABEL} AS month, count(*) AS count FROM incidents GROUP BY 1
"""


def year_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per year field of the date string, including dates without zero padding."""
    spec = Tally({"year": temporal.split_year("date_text")}, precount=["date_text"])
    return spec.over(read_incidents(spark, data_dir))


YEAR_FROM_TEXT_SQL = (
    f"SELECT {sql.SPLIT_YEAR} AS year, count(*) AS count FROM incidents GROUP BY 1"
)


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw hour field of the time string."""
    return Tally({"hour": temporal.hour_label("time_text")}).over(
        read_incidents(spark, data_dir)
    )


HOUR_LABEL_SQL = (
    f"SELECT {sql.HOUR_LABEL} AS hour, count(*) AS count FROM incidents GROUP BY 1"
)
