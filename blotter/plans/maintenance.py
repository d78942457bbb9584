"""Jobs that write tables. Each reads its output back and returns it, or a summary of it."""

from pyspark.sql import DataFrame, SparkSession

from blotter.maintenance.audit import audit_lines
from blotter.maintenance.corrections import CorrectedRecords, MonthlyCounts
from blotter.maintenance.publishing import MonthlyTable
from blotter.maintenance.validation import ValidatedRecords
from blotter.operators.changes import count_daily_active_records, build_version_history
from blotter.plans import definitions as sql
from blotter.schema import CSV_HEADERS
from blotter.sources.tables import read_incidents, read_table
from blotter.sources.versioned import VersionedTable
from blotter.workspace import new_scratch_folder


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid records, quarantine invalid ones, and return counts by failure reason."""
    tables = ValidatedRecords(spark, new_scratch_folder(spark, "validated"))
    tables.validate(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "districts")
    )
    return tables.summary()


VALIDATE_INCIDENTS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
        if(trim(category, ' ') != '', NULL, 'bad_category'),
        if(day IS NOT NULL, NULL, 'bad_date'),
        if(pddistrict IN (SELECT pddistrict FROM districts), NULL, 'bad_district'),
        if(placed, NULL, 'bad_position'),
        if(hour IS NOT NULL, NULL, 'bad_time'),
        if(day IS NULL OR dayofweek = dayname(day), NULL, 'bad_weekday')
    ), ''), 'ok') AS reasons, count(*) AS count
FROM {sql.RECORDS} GROUP BY 1
"""


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export's header and lines, and quarantine malformed lines."""
    quarantine = VersionedTable(spark, new_scratch_folder(spark, "malformed-lines"))
    return audit_lines(read_table(spark, data_dir, "export_lines"), quarantine)


_EXPECTED = [name.lower() for name in CSV_HEADERS]
CSV_LINE_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, trim(line_text, ' ') = '' AS blank,
        regexp_full_match(line_text || ',', '(([^,"]*|"([^"]|"")*"),)+') AS well_formed,
        {sql.CSV_FIELDS} AS fields,
        min(line_no) FILTER (NOT blank) OVER (PARTITION BY file_id) AS header_no
    FROM export_lines
),
headers AS (
    SELECT file_id, list_transform(fields, lambda name: lower(name)) AS names
    FROM lines WHERE line_no = header_no
),
shapes AS (
    SELECT *, CASE
        WHEN blank THEN 'blank' WHEN line_no = header_no THEN 'header'
        WHEN NOT well_formed THEN 'broken' WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) = len(names) THEN 'good' ELSE 'long' END AS shape
    FROM lines LEFT JOIN headers USING (file_id)
)
SELECT file_id, coalesce(len(names), 0)::INTEGER AS header_fields,
    (12 - coalesce(len(list_intersect(names, {_EXPECTED})), 0))::INTEGER AS missing_columns,
    count(*) FILTER (shape = 'blank') AS blank_lines,
    count(*) FILTER (shape = 'broken') AS broken_lines,
    count(*) FILTER (shape = 'short') AS short_lines,
    count(*) FILTER (shape = 'good') AS good_lines,
    count(*) FILTER (shape = 'long') AS long_lines
FROM shapes GROUP BY file_id, names
"""


def publish_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed records partitioned by year and month, and summarise each partition."""
    table = MonthlyTable(spark, new_scratch_folder(spark, "by-month"))
    table.publish(read_incidents(spark, data_dir))
    return table.summary()


PUBLISH_BY_MONTH_SQL = f"""
SELECT year, month, count(*) AS count, count(hour) AS timed_rows, min(day) AS first_date,
    max(day) AS last_date
FROM {sql.RECORDS} GROUP BY 1, 2
"""


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes, and return the resulting records."""
    base_df = read_incidents(spark, data_dir)
    table = CorrectedRecords(spark, new_scratch_folder(spark, "merged"), base_df)
    table.merge(read_table(spark, data_dir, "incident_feed"))
    return table.read()


MERGE_CORRECTIONS_SQL = f"""
SELECT * FROM incidents ANTI JOIN incident_feed USING (record_id)
UNION ALL
SELECT {sql.TEXT_COLUMN_LIST}, record_id FROM {sql.LATEST_MESSAGES} WHERE change_kind != 'delete'
"""


def refresh_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly category counts, apply the change feed, and return counts before and after."""
    counts = MonthlyCounts(
        spark, new_scratch_folder(spark, "counts"), read_incidents(spark, data_dir)
    )
    counts.refresh(read_table(spark, data_dir, "incident_feed"))
    return counts.restatement()


_BOTH_STATES = f"""(
    SELECT *, false AS merged FROM incidents UNION ALL SELECT *, true FROM ({MERGE_CORRECTIONS_SQL})
)"""
REFRESH_MONTHLY_COUNTS_SQL = f"""
SELECT year, month, category, count(*) FILTER (NOT merged) AS count_before,
    count(*) FILTER (merged) AS count_after
FROM {sql.typed_records_sql(_BOTH_STATES)} WHERE day IS NOT NULL GROUP BY 1, 2, 3
"""


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the change feed's version history (SCD Type 2) to support point-in-time counts."""
    history_table = VersionedTable(spark, new_scratch_folder(spark, "history"))
    history_table.replace(
        build_version_history(read_table(spark, data_dir, "incident_feed"))
    )
    return history_table.read()


RECORD_HISTORY_SQL = """
SELECT record_id, (count(*) FILTER (change_kind != 'delete') OVER sent)::INTEGER AS version,
    message_id, sent_at AS valid_from, lead(sent_at) OVER sent AS valid_to,
    category, pddistrict, date_text, resolution
FROM (SELECT DISTINCT * FROM incident_feed)
WINDOW sent AS (PARTITION BY record_id ORDER BY sent_at, message_id)
QUALIFY change_kind != 'delete'
"""


def restated_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's active records per category at the end of each day."""
    return count_daily_active_records(read_table(spark, data_dir, "incident_feed"))


RESTATED_DAILY_COUNTS_SQL = f"""
SELECT category, day, count(*) FILTER (valid_from::DATE = day) AS opened,
    count(*) FILTER (valid_to::DATE = day) AS closed,
    count(*) FILTER (valid_from::DATE <= day AND coalesce(valid_to::DATE > day, true)) AS count
FROM ({RECORD_HISTORY_SQL}), (
    SELECT unnest(generate_series(min(sent_at)::DATE, max(sent_at)::DATE, INTERVAL 1 DAY))::DATE
    FROM incident_feed
) calendar(day)
GROUP BY 1, 2
"""
