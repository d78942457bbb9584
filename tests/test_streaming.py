"""Streaming results match batch results regardless of batching, input order or restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from blotter.plans.catalog import get_reference_sql
from blotter.sources.tables import read_table, stream_table
from blotter.sources.versioned import VersionedTable
from blotter.streaming import counts, records
from blotter.streaming.sinks import UpsertTable
from tests.builders import make_message, make_record, write_rows
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.faults import stop_before_commit
from tests.odd_tables import build_edge_case_tables

STREAMING_QUERIES = {
    "stream_category_counts": counts.category_counts,
    "stream_hourly_district_counts": counts.hourly_district_counts,
    "stream_area_sliding_counts": counts.area_sliding_counts,
    "stream_address_sessions": counts.address_bursts,
    "stream_dedupe_feed": records.message_archive,
    "stream_current_records": records.current_records,
    "stream_quick_corrections": records.quick_corrections,
    "stream_late_reports": records.routed_reports,
}


class StreamSourceDirectory:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, spark, base_dir, table):
        self._spark = spark
        self._folder = base_dir
        self._table = table
        self._files = 0

    def deliver(self, rows):
        self._files += 1
        write_rows(
            self._folder / f"{self._table}.parquet" / f"{self._files}.parquet",
            self._table,
            rows,
        )

    def stream(self):
        return stream_table(
            self._spark, str(self._folder), self._table, files_per_batch=1
        )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_matches_reference_sql_with_out_of_order_input_and_restart(
    spark, odd_dir, tmp_path, name
):
    source_table = "incidents" if name == "stream_category_counts" else "incident_feed"
    static_dfs = [read_table(spark, odd_dir, "areas")] if "area" in name else []
    input_rows = build_edge_case_tables()[source_table]
    random.Random(name).shuffle(input_rows)

    source = StreamSourceDirectory(spark, tmp_path, source_table)
    for batch_indices in ([0, 1], [2]):
        for batch_index in batch_indices:
            source.deliver(input_rows[batch_index::3])
        table = STREAMING_QUERIES[name](
            source.stream(), *static_dfs, str(tmp_path / "out")
        ).catch_up()

    result = table.read()
    if name == "stream_late_reports":
        result = records.count_daily_timeliness(result)
    assert_matches_sql(result, get_reference_sql(name), odd_dir)


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
def test_interrupted_batch_is_counted_exactly_once(spark, tmp_path, after):
    source = StreamSourceDirectory(spark, tmp_path, "incidents")

    def ingest_batch():
        source.deliver([make_record()] * 2)
        return counts.category_counts(source.stream(), str(tmp_path / "out")).catch_up()

    ingest_batch()
    with stop_before_commit("table", after), pytest.raises(StreamingQueryException):
        ingest_batch()
    assert ingest_batch().read().first()["count"] == 6


def test_redelivered_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path, "incident_feed")
    source.deliver([make_message(1, "2019-07-01", "insert", 1)] * 30_000)
    archive = records.message_archive(source.stream(), str(tmp_path / "out"))
    query = archive.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (state_operator,) = query.recentProgress[0]["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 10
    assert archive.read().count() == 1


@pytest.mark.parametrize("stopped_table", ["messages", "table"])
def test_quick_corrections_deduplicates_messages_and_recovers_from_failure(
    spark, tmp_path, stopped_table
):
    source = StreamSourceDirectory(spark, tmp_path, "incident_feed")

    def ingest_batch(*messages):
        source.deliver(messages)
        return records.quick_corrections(
            source.stream(), str(tmp_path / "out")
        ).catch_up()

    insert_message = make_message(1, "2019-07-01 23:00", "insert", 7)
    delete_message = make_message(2, "2019-07-02", "delete", 7)
    ingest_batch(delete_message, make_message(3, "2019-06-01", "insert", 8))
    (pruned_partition_file,) = tmp_path.glob("out/messages/*/day=18048/*.parquet")
    original_bytes = pruned_partition_file.read_bytes()
    pruned_partition_file.write_text("not Parquet: made unreadable for the test")
    with stop_before_commit(stopped_table), pytest.raises(StreamingQueryException):
        ingest_batch(insert_message, insert_message)
    assert rows(ingest_batch(insert_message, delete_message).read()) == [
        (1, 2, 7, "delete", False)
    ]
    pruned_partition_file.write_bytes(original_bytes)
    assert VersionedTable(spark, tmp_path / "out" / "messages").read().count() == 3


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path, "incidents")
    for batch_id in range(5):
        source.deliver(
            [
                make_record(record_id=key, category=str(batch_id))
                for key in range(batch_id, batch_id + 2)
            ]
        )
    table = UpsertTable(
        source.stream(), str(tmp_path / "out"), ["record_id"], compact_after=2
    )
    actual = rows(table.catch_up().read().select("record_id", "category"))
    assert_same_rows(actual, enumerate("012344"))
    assert len(VersionedTable(spark, tmp_path / "out" / "table").live_commits()) <= 2


def test_late_message_merges_two_sessions_in_running_query(spark, tmp_path):
    source = StreamSourceDirectory(spark, tmp_path, "incident_feed")
    source.deliver(
        [
            make_message(1, "2019-07-01 01:00", "insert", 1),
            make_message(2, "2019-07-01 13:00", "insert", 2),
        ]
    )
    sessions = counts.address_bursts(source.stream(), str(tmp_path / "out"))
    query = sessions.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert sessions.read().count() == 2
        source.deliver([make_message(3, "2019-07-01 07:00", "insert", 3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(sessions.read().drop("address")) == [
        (datetime(2019, 7, 1, 1), datetime(2019, 7, 1, 13), 3)
    ]


def test_late_future_and_undated_reports_are_routed_to_held_partition(spark, tmp_path):
    sent_times = [
        "2016-03-04 07:04:59",
        "2016-03-04 07:05",
        "2016-03-11 07:05",
        "2016-03-11 07:05:01",
    ]
    messages = [
        make_message(i, sent_at, "insert", i) for i, sent_at in enumerate(sent_times)
    ]
    source = StreamSourceDirectory(spark, tmp_path, "incident_feed")
    source.deliver(
        [*messages, make_message(4, sent_times[1], "insert", 4, time_text="7:05")]
    )
    records.routed_reports(source.stream(), str(tmp_path / "out")).catch_up()

    def read_partition(route):
        return rows(
            spark.read.parquet(f"{tmp_path}/out/table/route={route}").select(
                "record_id", "status"
            )
        )

    assert_same_rows(read_partition("on_time"), [(1, "on_time"), (2, "on_time")])
    assert_same_rows(
        read_partition("held"), [(0, "future"), (3, "late"), (4, "undated")]
    )


def test_starting_stream_preserves_session_config(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    records.message_archive(
        stream_table(spark, odd_dir, "incident_feed"), str(tmp_path)
    ).catch_up()
    assert spark.conf.getAll == original_conf
