"""Tests for table maintenance: write behaviour, crash recovery and idempotency."""

import os
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import dayofmonth, spark_partition_id

from blotter.analyses import questions, trends
from blotter.maintenance.audit import audit_lines
from blotter.maintenance.corrections import CorrectedRecords, MonthlyCounts
from blotter.maintenance.curation import CuratedRecords
from blotter.maintenance.loading import ExportLoader
from blotter.maintenance.publishing import MonthlyTable
from blotter.maintenance.validation import ValidatedRecords
from blotter.operators.changes import get_versions_as_of, build_version_history
from blotter.plans.maintenance import MERGE_CORRECTIONS_SQL, REFRESH_MONTHLY_COUNTS_SQL
from blotter.sources.tables import read_table
from blotter.sources.versioned import VersionedTable
from tests.builders import make_df, make_message, make_record
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan, rows
from tests.faults import SimulatedCrash, stop_before_commit


@pytest.fixture
def odd_feed(spark, odd_dir):
    return read_table(spark, odd_dir, "incident_feed")


def test_every_record_is_either_accepted_or_quarantined_unchanged(
    spark, odd_dir, odd_records, tmp_path
):
    tables = ValidatedRecords(spark, tmp_path / "t")
    tables.validate(odd_records, read_table(spark, odd_dir, "districts"))
    accepted = rows(tables.accepted())
    quarantined = rows(tables.quarantined())
    assert accepted and all(row[-1].startswith("bad_") for row in quarantined)
    assert Counter(accepted) + Counter(row[:-1] for row in quarantined) == Counter(
        rows(odd_records)
    )


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic CSV lines, some deliberately malformed.
    raw_lines = [" ", "Category,X", "A,1", "B", "C,1,2", 'D,"1', ""]
    line_records = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines)
    ]
    quarantine_table = VersionedTable(spark, tmp_path / "q")
    audit_df = audit_lines(
        make_df(spark, line_records, "export_lines"), quarantine_table
    )
    assert rows(audit_df) == [(1, 2, 10, 2, 1, 1, 1, 1)]
    expected = [(1, 3, "short", "B"), (1, 4, "long", "C,1,2"), (1, 5, "broken", 'D,"1')]
    assert_same_rows(rows(quarantine_table.read()), expected)


@pytest.mark.parametrize("stopped_table", ["records", "ledger"])
def test_files_are_loaded_exactly_once_after_crash(spark, tmp_path, stopped_table):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    content = "Date,Category\n03/04/2016,A\n03/04/2016,A\n\n3/4/2016,B\n"

    def make_loader():
        return ExportLoader(spark, tmp_path / "table")

    (input_dir / "first.csv").write_text(content)
    make_loader().load(str(input_dir))
    (input_dir / "same again [1] 50%.csv").write_text(content)
    (input_dir / "header only.csv").write_text("Category\n")
    os.utime(input_dir / "header only.csv", (1e9, 1e9))
    with stop_before_commit(stopped_table), pytest.raises(StreamingQueryException):
        make_loader().load(str(input_dir), files_per_batch=1)

    expected_stats = (3, 2, date(2016, 3, 4), date(2016, 3, 4))
    for _ in range(2):
        make_loader().load(str(input_dir))
        files_df = make_loader().files().drop("source_file", "bytes")
        assert_same_rows(
            rows(files_df), [expected_stats, expected_stats, (0, 0, None, None)]
        )
        assert make_loader().records().count() == 6


def test_publish_month_overwrites_only_target_partition(spark, tmp_path):
    dates = ["03/04/2016", "03/05/2016", "04/01/2016", "bad"]
    table = MonthlyTable(spark, tmp_path / "t")
    table.publish(
        make_df(spark, [make_record(date_text=text, category="OLD") for text in dates])
    )
    updated_df = make_df(
        spark, [make_record(date_text=text, category="NEW") for text in dates[1:]]
    )
    table.publish_month(updated_df, 2016, 3)
    published = rows(table.read().select("year", "month", "category"))
    assert_same_rows(
        published, [(2016, 3, "NEW"), (2016, 4, "OLD"), (None, None, "OLD")]
    )

    table.publish_month(updated_df, None, None)
    assert rows(table.read().filter("year IS NULL").select("category")) == [("NEW",)]


def test_publish_month_clears_partition_when_no_records_match(spark, tmp_path):
    march = make_record(date_text="03/04/2016")
    april = make_record(date_text="04/01/2016")
    table = MonthlyTable(spark, tmp_path / "t")
    table.publish(make_df(spark, [march, april]))
    table.publish_month(make_df(spark, [april]), 2016, 3)
    assert rows(table.read().select("month")) == [(4,)]


def test_month_filter_prunes_other_partitions(spark, odd_records, tmp_path):
    table = MonthlyTable(spark, tmp_path / "t")
    table.publish(odd_records)
    for file in tmp_path.glob("t/commit=*/year=2017/*/*.parquet"):
        file.write_text("not Parquet: made unreadable for the test")
    assert table.read().filter("year = 2016 AND month = 3").count() > 400


def test_linear_trends_prunes_year_partitions(spark, odd_records, tmp_path):
    table = MonthlyTable(spark, tmp_path / "t")
    table.publish(odd_records)
    result_df = trends.linear_trends(table.read(), 2016, 2017)
    assert re.search(
        r"PartitionFilters:.*year#\d+ >= 2016", get_physical_plan(result_df)
    )
    assert "date_text" not in get_physical_plan(result_df)
    assert_same_rows(
        rows(result_df), rows(trends.linear_trends(odd_records, 2016, 2017))
    )


def test_month_filtered_queries_prune_partitions_without_losing_rows(
    spark, odd_records, tmp_path
):
    table = MonthlyTable(spark, tmp_path / "t")
    table.publish(odd_records)
    month_queries = [
        query
        for query in questions.standard_questions().values()
        if query.months is not None
    ]
    assert len(month_queries) == 8
    for query in month_queries:
        result_df = query.over(table.read())
        assert re.search(r"PartitionFilters: \[.*year#", get_physical_plan(result_df))
        assert rows(result_df) == rows(query.over(odd_records))


def corrupt_parquet_files(directories):
    for file in (
        file for directory in directories for file in Path(directory).rglob("*.parquet")
    ):
        file.write_text("not Parquet: made unreadable for the test")


def test_superseded_partitions_are_listed_and_not_read(spark, tmp_path):
    records = [make_record(date_text=f"0{month}/04/2016") for month in (3, 4, 5)]
    table = MonthlyTable(spark, tmp_path / "t")
    table.publish(make_df(spark, records))
    table.publish(make_df(spark, records[:1] * 2))
    table.publish_month(make_df(spark, []), 2016, 5)
    assert sorted(Path(path).name for path in table.superseded()) == [
        "month=3",
        "month=5",
    ]
    corrupt_parquet_files(table.superseded())
    assert_same_rows(rows(table.summary().select("month", "count")), [(3, 2), (4, 1)])


def test_small_merges_write_deltas_until_compaction_threshold(spark, tmp_path):
    base_df = make_df(
        spark, [make_record(record_id=record_id) for record_id in range(500)]
    )
    table = CorrectedRecords(spark, tmp_path / "t", base_df, compact_after=3)
    changes = [(2, "update", 7), (1, "delete", 7), (3, "delete", 8), (4, "insert", 900)]
    for message_id, operation, record_id in changes:
        message = make_message(
            message_id, f"2019-07-0{message_id}", operation, record_id, category="NEW"
        )
        table.merge(make_df(spark, [message], "incident_feed"))
    commit_dirs = sorted(tmp_path.glob("t/commit=*"))
    assert [spark.read.parquet(str(path)).count() for path in commit_dirs] == [
        1,
        1,
        1,
        500,
        1,
    ]
    corrupt_parquet_files(table.superseded())
    assert table.read().count() == 500
    changed_df = table.read().filter("category = 'NEW'").select("record_id")
    assert sorted(rows(changed_df)) == [(7,), (900,)]


def test_curation_reconciles_row_counts_and_is_idempotent(spark, tmp_path):
    records = [
        make_record(record_id=1),
        make_record(record_id=1, category="burglary "),
        make_record(record_id=2),
    ]
    records += [
        make_record(record_id=3, x="n/a"),
        make_record(record_id=4, x="0", address="NOWHERE"),
    ]
    records += [make_record(record_id=5, date_text="bad"), make_record(record_id=6)]
    feed = [make_message(1, "2019-07-01", "update", 2, date_text="4/1/2016")] * 2
    feed += [make_message(2, "2019-07-01", "delete", 6)]
    csv_line = "ARSON,Fri,03/04/2016,07:05,MISSION,100 Block of TEST ST\n"
    (tmp_path / "a.csv").write_text(
        "Category,DayOfWeek,Date,Time,PdDistrict,Address\n" + 3 * csv_line
    )
    districts_df = make_df(spark, [{"pddistrict": "MISSION"}], "districts")
    input_dfs = (
        make_df(spark, records),
        make_df(spark, feed, "incident_feed"),
        districts_df,
    )

    table = CuratedRecords(spark, tmp_path / "t")
    for _ in range(2):
        table.curate(*input_dfs, str(tmp_path / "a.csv"))
        expected = [
            ("incidents", 2016, 3, 4, 1, 1, 1, 1, 2),
            ("incidents", None, None, 1, 0, 0, 0, 1, 0),
            ("feed", 2016, 4, 1, 1, 0, 0, 0, 1),
            ("exports", 2016, 3, 3, 3, 2, 1, 0, 1),
        ]
        assert_same_rows(rows(table.account()), expected)
        published = rows(table.published().select("record_id", "x", "hour"))
        assert_same_rows(
            published, [(record_id, "-122.44", 7) for record_id in (1, 2, 3, None)]
        )
        quarantined = rows(table.quarantined().select("record_id", "reasons"))
        assert_same_rows(quarantined, [(4, "bad_position"), (5, "bad_date")])


def make_out_of_order_batches(feed_df):
    """Return three batches: messages sent after the 14th of the month, the rest, and a full replay."""
    is_late_in_month = dayofmonth("sent_at") > 14
    return [
        feed_df.filter(is_late_in_month),
        feed_df.filter(~is_late_in_month),
        feed_df,
    ]


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, odd_records, odd_feed, tmp_path
):
    for batch_index, batch_df in enumerate(make_out_of_order_batches(odd_feed)):
        table = CorrectedRecords(spark, tmp_path / "t", odd_records)
        table.merge(batch_df)
        if batch_index:
            assert_matches_sql(table.read(), MERGE_CORRECTIONS_SQL, odd_dir)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = CorrectedRecords(
        spark, tmp_path / "merged", make_df(spark, [make_record()])
    )
    table.merge(
        make_df(
            spark,
            [make_message(1, "2019-07-01", "update", 1, category="A")],
            "incident_feed",
        )
    )
    with stop_before_commit("merged"), pytest.raises(SimulatedCrash):
        table.merge(
            make_df(
                spark, [make_message(2, "2019-07-02", "delete", 1)], "incident_feed"
            )
        )
    assert rows(table.read().select("record_id", "category")) == [(1, "A")]


def test_counts_refresh_handles_out_of_order_batches_and_crash(
    spark, odd_dir, odd_records, odd_feed, tmp_path
):
    first_batch_df, *remaining_batches = make_out_of_order_batches(odd_feed)
    counts = MonthlyCounts(spark, tmp_path / "t", odd_records, compact_after=2)
    counts.refresh(first_batch_df)
    failed_batch_df = make_df(
        spark, [make_message(9999, "2030-01-01", "delete", 1)], "incident_feed"
    )
    with stop_before_commit("counts"), pytest.raises(SimulatedCrash):
        counts.refresh(failed_batch_df)
    for batch_df in [*remaining_batches, first_batch_df]:
        counts.refresh(batch_df)
        corrupt_parquet_files(
            VersionedTable(spark, tmp_path / "t" / "counts").superseded()
        )
        assert_matches_sql(counts.restatement(), REFRESH_MONTHLY_COUNTS_SQL, odd_dir)


def test_version_history_spreads_hot_key_across_partitions_and_keeps_order(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hot_key_updates = [
        make_message(message_id, "2019-07-01 10:00", "update", 5)
        for message_id in range(1, 2001)
    ]
    history_df = build_version_history(make_df(spark, hot_key_updates, "incident_feed"))
    actual = history_df.withColumn("task", spark_partition_id()).collect()
    assert len(actual) == 2000 and all(row.version == row.message_id for row in actual)
    assert [row.version for row in actual if row.valid_to is None] == [2000]
    assert len({row.task for row in actual}) > 1


def test_version_history_supports_point_in_time_queries(spark):
    messages = [
        make_message(1, "2019-07-01 10:00", "insert", 5, category="A"),
        make_message(3, "2019-07-02 10:00", "update", 5, category="C"),
        make_message(2, "2019-07-02 10:00", "update", 5, category="B"),
        make_message(4, "2019-07-03 10:00", "delete", 5),
        make_message(5, "2019-07-04 10:00", "update", 5, category="D"),
    ]
    history_df = build_version_history(make_df(spark, messages, "incident_feed"))
    snapshots = [
        get_versions_as_of(history_df, datetime(2019, 7, day, 10))
        for day in range(1, 5)
    ]
    actual = [
        rows(snapshot_df.select("version", "category")) for snapshot_df in snapshots
    ]
    assert actual == [[(1, "A")], [(3, "C")], [], [(4, "D")]]
