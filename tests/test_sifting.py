"""Test that only Bloom filter matches are shuffled when the key set is too large to broadcast."""

import pytest
from pyspark.sql.functions import col

from blotter.maintenance.corrections import CorrectedRecords
from blotter.operators import joins
from tests.builders import make_df, make_message, make_record
from tests.compare import assert_same_rows, rows
from tests.shuffles import shuffling_less_than, make_wide_records


@pytest.mark.parametrize("limit", [-1, 100, 2000, 1_000_000])
def test_anti_join_is_exact_at_any_broadcast_threshold(spark, configure, limit):
    configure(joins.BROADCAST_SETTING, str(limit))
    input_rows = [("a", key) for key in [*range(-500, 500), None]] * 2
    excluded_keys = [*range(-300, 900, 3)]
    keys_df = spark.createDataFrame(
        [(key,) for key in [*excluded_keys, 0, None]], "id int"
    )
    unmatched_df = joins.anti_join_keys(
        spark.createDataFrame(input_rows, "label string, id long"), keys_df, "id"
    )
    assert_same_rows(
        rows(unmatched_df), [row for row in input_rows if row[1] not in excluded_keys]
    )


@pytest.mark.parametrize("limit", [-1, 1_000_000])
def test_bloom_filter_split_treats_flagged_rows_as_candidates_and_preserves_all_rows(
    spark, configure, limit
):
    configure(joins.BROADCAST_SETTING, str(limit))
    input_rows = [
        (key, flag) for key in (1, 2, None) for flag in (True, False, None)
    ] * 2
    input_df = spark.createDataFrame(input_rows, "id long, flag boolean")
    unmatched_rows, candidate_rows = map(
        rows,
        joins.split_by_bloom_filter(input_df, spark.range(2), "id", also=col("flag")),
    )
    assert_same_rows(unmatched_rows + candidate_rows, input_rows)
    assert not [row for row in unmatched_rows if row[0] == 1 or row[1]]


def test_merge_shuffles_only_affected_records_when_feed_is_too_large_to_broadcast(
    spark, configure, tmp_path
):
    configure(joins.BROADCAST_SETTING, "2000")
    base_df = make_df(
        spark, make_wide_records(3000) + [make_record(record_id=None)] * 2
    )
    feed = [
        make_message(record_id, "2019-07-01", "delete", record_id)
        for record_id in range(200)
    ]
    table = CorrectedRecords(spark, tmp_path / "t", base_df)
    with shuffling_less_than(spark, wide_rows=600):
        table.merge(make_df(spark, feed, "incident_feed"))
    expected = [(record_id,) for record_id in [*range(200, 3000), None, None]]
    assert_same_rows(rows(table.read().select("record_id")), expected)
