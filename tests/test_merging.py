"""Tests that a feed changing much of the table is merged in one rewrite, with no intermediate delta."""

import pytest

from blotter.maintenance.corrections import CorrectedRecords
from blotter.operators.joins import BROADCAST_SETTING
from tests.builders import make_df, make_message, make_record
from tests.compare import assert_same_rows, rows


def list_commit_kinds(table_dir):
    return [marker.suffix for marker in sorted(table_dir.glob("_commits/[0-9]*"))]


def test_large_merge_commits_once_and_preserves_null_keys_and_unmatched_duplicates(
    spark, tmp_path
):
    base_df = make_df(
        spark, [make_record(record_id=record_id) for record_id in (1, 2, 3, None)] * 2
    )
    feed = [make_message(2, "2019-07-01", "update", 1, category=None)] * 2
    feed += [
        make_message(1, "2019-07-01", "update", 1),
        make_message(3, "2019-07-01", "delete", 2),
    ]
    feed += [
        make_message(4, "2019-07-01", "delete", 8),
        make_message(5, "2019-07-01", "update", 9),
    ]
    expected = [(1, None), (9, "BURGLARY")] + [(3, "BURGLARY"), (None, "BURGLARY")] * 2
    table = CorrectedRecords(spark, tmp_path, base_df)
    for merge_count in (1, 2):
        table.merge(make_df(spark, feed, "incident_feed"))
        assert_same_rows(rows(table.read().select("record_id", "category")), expected)
        assert list_commit_kinds(tmp_path) == [".replace"] * merge_count


@pytest.mark.parametrize("limit", [100, 1_000_000])
def test_merge_exceeding_change_ratio_compacts_existing_deltas(
    spark, configure, tmp_path, limit
):
    configure(BROADCAST_SETTING, str(limit))
    base_df = make_df(
        spark, [make_record(record_id=record_id) for record_id in range(100)]
    )
    hot_key_updates = [
        make_message(i, "2019-07-09", "update", 0, category="NEW") for i in range(50)
    ]
    older_deletes = [make_message(60 + i, "2019-07-01", "delete", i) for i in range(4)]
    table = CorrectedRecords(spark, tmp_path, base_df)
    for feed in (
        [*hot_key_updates, make_message(50, "2019-07-09", "delete", 99)],
        [],
        older_deletes,
    ):
        table.merge(make_df(spark, feed, "incident_feed"))
    expected = [(0, "NEW")] + [(record_id, "BURGLARY") for record_id in range(4, 99)]
    assert_same_rows(rows(table.read().select("record_id", "category")), expected)
    assert list_commit_kinds(tmp_path) == [".append", ".append", ".replace"]
