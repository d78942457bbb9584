"""Message and record tables built incrementally from the change feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, to_date, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.changes import (
    IS_INSERT,
    NOT_DELETED,
    get_new_reports,
    deduplicate_messages,
    reporting_delay,
)
from blotter.schema import TEXT_COLUMNS
from blotter.sources.versioned import VersionedTable
from blotter.streaming.sinks import AppendOnlyTable, StreamingTable, UpsertTable


def message_archive(feed: DataFrame, path: str) -> AppendOnlyTable:
    """Archive messages unchanged, dropping duplicates no matter how late they arrive."""
    return AppendOnlyTable(deduplicate_messages(feed), path)


def current_records(feed: DataFrame, path: str) -> UpsertTable:
    """Maintain the current state of each record by upserting its latest message.

    Deletes are kept as tombstones and filtered out on read, so an older message cannot restore a
    deleted record.
    """

    def drop_tombstones(df: DataFrame) -> DataFrame:
        return df.filter(NOT_DELETED).select(
            "record_id", "message_id", "sent_at", *TEXT_COLUMNS
        )

    newest_first = [desc("sent_at"), desc("message_id")]
    return UpsertTable(feed, path, ["record_id"], newest_first, view=drop_tombstones)


class QuickCorrections(StreamingTable):
    """A table of inserts joined to their changes per micro-batch, without streaming state.

    Each message is stored once, partitioned by sent date. A micro-batch reads only the partitions
    its messages can match, both to deduplicate redeliveries and to find join matches. These are
    batch joins, so adaptive query execution handles skew from frequently changed records.
    """

    def __init__(self, feed: DataFrame, path: str, within: timedelta) -> None:
        columns = ["message_id", "record_id", "sent_at", "change_kind", "category"]
        super().__init__(
            feed.selectExpr(*columns, "unix_date(date(sent_at)) AS day"), path
        )
        spark = feed.sparkSession
        self._within = within
        self._messages = VersionedTable(spark, f"{path}/messages", self._stream.schema)
        empty_df = self._messages.read_commits([])
        self._pairs = VersionedTable(
            spark, self._output, self._match(empty_df, empty_df).schema
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit both tables at version ``batch_id``, so a retry writes only what is missing."""
        max_day_offset = self._within.days + 1
        sent_days = [day for (day,) in batch_df.select("day").distinct().collect()]
        if not sent_days:
            return
        candidate_days = {
            str(day + offset)
            for day in sent_days
            for offset in range(-max_day_offset, max_day_offset + 1)
        }
        prior_commits = self._messages.live_commits(as_of=batch_id - 1)
        existing_df = self._messages.read_commits(
            prior_commits, f"day={{{','.join(candidate_days)}}}"
        )
        deduplicated_df = batch_df.distinct().join(
            existing_df, "message_id", "left_anti"
        )
        self._messages.append(deduplicated_df, batch_id, partition_by=["day"])

        new_df = self._messages.read_commits(
            self._messages.live_commits(as_of=batch_id)[-1:]
        )
        self._pairs.append(
            self._match(new_df, new_df.union(existing_df)).union(
                self._match(existing_df, new_df)
            ),
            batch_id,
        )

    def _match(
        self, insert_candidates: DataFrame, change_candidates: DataFrame
    ) -> DataFrame:
        inserts = (
            insert_candidates.filter(IS_INSERT)
            .select("message_id", "record_id", "sent_at", "category")
            .toDF("insert_id", "record_id", "inserted_at", "first_category")
            .withColumn("deadline", col("inserted_at") + lit(self._within))
            .withColumn(
                "date", expr("explode(sequence(date(inserted_at), date(deadline)))")
            )
            .withColumn("day", unix_date("date"))
        )
        return (
            inserts.join(
                change_candidates.filter(f"NOT {IS_INSERT}"), ["record_id", "day"]
            )
            .filter("sent_at BETWEEN inserted_at AND deadline")
            .selectExpr(
                "insert_id",
                "message_id AS change_id",
                "record_id",
                "change_kind",
                f"{NOT_DELETED} AND category IS DISTINCT FROM first_category AS category_changed",
            )
        )


def quick_corrections(
    feed: DataFrame, path: str, within: timedelta = timedelta(hours=24)
) -> QuickCorrections:
    """Join each insert to every change to the same record sent at most ``within`` later.

    Messages may arrive out of order. ``within`` must not change for the lifetime of the table.
    """
    return QuickCorrections(feed, path, within)


def classify_timeliness(late_after: timedelta = timedelta(days=7)) -> Column:
    """Classify a message's reporting delay as ``on_time``, ``late``, ``future`` or ``undated``."""
    delay = reporting_delay()
    return (
        when(delay.isNull(), "undated")
        .when(delay < lit(timedelta(0)), "future")
        .when(delay > lit(late_after), "late")
        .otherwise("on_time")
    )


def routed_reports(
    feed: DataFrame, path: str, late_after: timedelta = timedelta(days=7)
) -> AppendOnlyTable:
    """Add ``status`` to new reports and partition them into ``route=on_time`` or ``route=held``."""
    reports = (
        get_new_reports(feed, "sent_at", "record_id", *TEXT_COLUMNS)
        .withColumn("status", classify_timeliness(late_after))
        .withColumn("route", expr("if(status = 'on_time', 'on_time', 'held')"))
    )
    return AppendOnlyTable(reports, path, partition_by=["route"])


def count_daily_timeliness(routed_df: DataFrame) -> DataFrame:
    """Count routed reports per sent date and status."""
    return routed_df.groupBy(to_date("sent_at").alias("sent_day"), "status").count()
