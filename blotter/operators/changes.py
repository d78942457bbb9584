"""Operators for the publisher's change data capture (CDC) feed of inserts, updates and deletes.

Messages can be redelivered and arrive out of order. They are ordered by ``sent_at``, with
``message_id`` as the tie-breaker.
"""

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lead,
    lit,
    spark_partition_id,
)

from blotter.functions.temporal import occurred_at
from blotter.functions.text import ColumnOrName
from blotter.operators.ranking import get_first_per_group
from blotter.operators.series import fill_gaps
from blotter.workspace import checkpoint

IS_INSERT = "change_kind = 'insert'"
NOT_DELETED = "change_kind IS DISTINCT FROM 'delete'"

HISTORY_COLUMNS = ("category", "pddistrict", "date_text", "resolution")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, keeping one row per ``message_id``. Supports streaming input.

    Streaming deduplication shuffles every duplicate, so a message stuck in a redelivery loop would
    overload one task. Duplicates within an Arrow batch are therefore dropped before the shuffle.
    """
    if not messages.isStreaming:
        return messages.distinct()
    prefiltered = messages.filter(
        arrow_udf(_is_first_in_batch, "boolean")("message_id")
    )
    return prefiltered.dropDuplicates(["message_id"])


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def get_new_reports(feed: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``message_id`` and the given columns of the deduplicated insert messages."""
    return deduplicate_messages(feed.filter(IS_INSERT).select("message_id", *columns))


def reporting_delay() -> Column:
    """Return the interval from incident to message, or null without a valid date and time."""
    return col("sent_at") - occurred_at("date_text", "time_text")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each record, which may be a delete."""
    return get_first_per_group(
        feed, ["record_id"], [desc("sent_at"), desc("message_id")]
    )


def build_version_history(
    feed: DataFrame, columns: tuple[str, ...] = HISTORY_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history: each record's versions, numbered from 1, with validity ranges.

    A version ends at the record's next message, including a delete; the current version has a null
    ``valid_to``. To avoid skew, the feed is range-partitioned by record and send order, and version
    numbers and end times are then carried across partition boundaries. Even a burst of changes to
    one record within one second is therefore spread over many tasks.
    """
    slice_keys = ["record_id", "slice"]
    messages = checkpoint(
        feed.select("message_id", "sent_at", "change_kind", "record_id", *columns)
        .distinct()
        .repartitionByRange("record_id", "sent_at", "message_id")
        .withColumn("slice", spark_partition_id())
    )
    version_count = count_if(expr(NOT_DELETED))

    record_window = Window.partitionBy("record_id").orderBy("slice")
    slice_offsets = (
        messages.groupBy(*slice_keys)
        .agg(version_count.alias("versions"), F.min("sent_at").alias("opened"))
        .select(
            *slice_keys,
            (F.sum("versions").over(record_window) - col("versions")).alias(
                "earlier_versions"
            ),
            lead("opened").over(record_window).alias("next_opened"),
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("sent_at", "message_id")
    return (
        messages.join(slice_offsets, slice_keys)
        .withColumn(
            "version",
            (col("earlier_versions") + version_count.over(slice_window)).cast("int"),
        )
        .withColumn(
            "valid_to", coalesce(lead("sent_at").over(slice_window), "next_opened")
        )
        .filter(NOT_DELETED)
        .withColumnRenamed("sent_at", "valid_from")
        .select(
            "record_id", "version", "message_id", "valid_from", "valid_to", *columns
        )
    )


def get_versions_as_of(history: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the versions that were current at ``as_of``, given in the feed's local time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_expired = (col("valid_to") <= as_of_ts).eqNullSafe(True)
    return history.filter((col("valid_from") <= as_of_ts) & ~is_expired)


def count_daily_active_records(feed: DataFrame, key: str = "category") -> DataFrame:
    """Count the active records per ``key`` at the end of each day in the feed's date range.

    ``opened`` and ``closed`` count the versions that began and ended that day. A running total of
    their difference covers all days at once, whereas ``get_versions_as_of`` needs a pass per day.
    """
    first_day, last_day = feed.selectExpr(
        "date(min(sent_at))", "date(max(sent_at))"
    ).first()
    changes = build_version_history(feed, (key,)).selectExpr(
        key,
        "stack(2, date(valid_from), 1, 0, date(valid_to), 0, 1) AS (day, opened, closed)",
    )
    daily_changes = (
        changes.filter("day IS NOT NULL")
        .groupBy(key, "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("count", expr("opened - closed"))
    )
    return (
        fill_gaps(
            daily_changes,
            [key],
            "day",
            first_day or datetime.date.max,
            last_day or datetime.date.max,
        )
        .fillna(0, ["opened", "closed"])
        .withColumn(
            "count", F.sum("count").over(Window.partitionBy(key).orderBy("day"))
        )
    )
