"""Streaming jobs. Each processes all available files, stops, and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import definitions as sql
from blotter.sources.tables import read_table, stream_table
from blotter.streaming import counts, records
from blotter.workspace import new_scratch_folder


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts per district and category from a stream of incident files."""
    incidents = stream_table(spark, data_dir, "incidents")
    return (
        counts.category_counts(incidents, new_scratch_folder(spark, "categories"))
        .catch_up()
        .read()
    )


STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT pddistrict, category, count(*) AS count, max(day) AS latest_date
FROM {sql.RECORDS} GROUP BY 1, 2
"""


def stream_hourly_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new reports per district, incident date and hour."""
    feed = stream_table(spark, data_dir, "incident_feed")
    return (
        counts.hourly_district_counts(feed, new_scratch_folder(spark, "hourly"))
        .catch_up()
        .read()
    )


STREAM_HOURLY_DISTRICT_COUNTS_SQL = f"""
SELECT day, hour, pddistrict, count(*) AS count
FROM {sql.NEW_REPORTS} WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_area_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new reports per monitored area in 24-hour windows that slide every six hours."""
    feed = stream_table(spark, data_dir, "incident_feed")
    areas = read_table(spark, data_dir, "areas")
    return (
        counts.area_sliding_counts(feed, areas, new_scratch_folder(spark, "areas"))
        .catch_up()
        .read()
    )


STREAM_AREA_SLIDING_COUNTS_SQL = f"""
SELECT area_id, time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(6 * back) AS window_start,
    count(*) AS count
FROM {sql.NEW_REPORTS} JOIN areas ON {sql.IN_AREA}, range(4) r(back) GROUP BY 1, 2
"""


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize new reports by address to identify ongoing activity."""
    feed = stream_table(spark, data_dir, "incident_feed")
    return (
        counts.address_bursts(feed, new_scratch_folder(spark, "bursts"))
        .catch_up()
        .read()
    )


STREAM_ADDRESS_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT address, sent_at,
        sent_at - lag(sent_at) OVER (PARTITION BY address ORDER BY sent_at) AS pause
    FROM {sql.NEW_REPORTS} WHERE address IS NOT NULL
),
bursts AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 6 HOUR) OVER (PARTITION BY address ORDER BY sent_at) AS n
    FROM pauses
)
SELECT address, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS count
FROM bursts GROUP BY address, n
"""


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated archive of the feed's messages."""
    feed = stream_table(spark, data_dir, "incident_feed")
    return (
        records.message_archive(feed, new_scratch_folder(spark, "archive"))
        .catch_up()
        .read()
    )


STREAM_DEDUPE_FEED_SQL = "SELECT DISTINCT * FROM incident_feed"


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every record in the feed."""
    feed = stream_table(spark, data_dir, "incident_feed")
    return (
        records.current_records(feed, new_scratch_folder(spark, "current"))
        .catch_up()
        .read()
    )


STREAM_CURRENT_RECORDS_SQL = f"""
SELECT record_id, message_id, sent_at, {sql.TEXT_COLUMN_LIST}
FROM {sql.LATEST_MESSAGES} WHERE change_kind != 'delete'
"""


def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new records to the corrections sent within the following 24 hours."""
    feed = stream_table(spark, data_dir, "incident_feed")
    return (
        records.quick_corrections(feed, new_scratch_folder(spark, "corrections"))
        .catch_up()
        .read()
    )


STREAM_QUICK_CORRECTIONS_SQL = """
SELECT DISTINCT i.message_id AS insert_id, c.message_id AS change_id, record_id, c.change_kind,
    c.change_kind != 'delete' AND c.category IS DISTINCT FROM i.category AS category_changed
FROM incident_feed i JOIN incident_feed c USING (record_id)
WHERE i.change_kind = 'insert' AND c.change_kind != 'insert'
    AND c.sent_at BETWEEN i.sent_at AND i.sent_at + INTERVAL 24 HOUR
"""


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route new reports by reporting delay and count them per sent date and status."""
    feed = stream_table(spark, data_dir, "incident_feed")
    routed_table = records.routed_reports(
        feed, new_scratch_folder(spark, "routed")
    ).catch_up()
    return records.count_daily_timeliness(routed_table.read())


STREAM_LATE_REPORTS_SQL = f"""
SELECT sent_at::DATE AS sent_day,
    CASE WHEN day + clock IS NULL THEN 'undated' WHEN sent_at < day + clock THEN 'future'
        WHEN sent_at > day + clock + INTERVAL 7 DAY THEN 'late' ELSE 'on_time' END AS status,
    count(*) AS count
FROM {sql.NEW_REPORTS} GROUP BY 1, 2
"""
