"""Test that duplicate detection is exact and avoids shuffling unique rows in full."""

from pyspark.sql.functions import length

from blotter.analyses.offences import collapse_to_incidents
from tests.builders import make_df, make_record
from tests.compare import assert_same_rows, rows
from tests.shuffles import shuffling_less_than, make_wide_records


def test_collapse_shuffles_full_rows_only_for_duplicates(spark):
    records = make_wide_records(3000)
    with shuffling_less_than(spark, wide_rows=600):
        incidents_df = collapse_to_incidents(make_df(spark, records + records[:20]))
        actual = [row[:3] for row in rows(incidents_df)]
    assert_same_rows(actual, [(str(n), 4 if n <= 10 else 2, 2) for n in range(1, 1501)])


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        "blotter.operators.copies.fingerprint", lambda *_, **__: length("x")
    )
    records = [
        make_record(descript=text) for text in ("A", "A", "a", "", None, None)
    ] + [make_record(x="0")]
    incidents_df = collapse_to_incidents(make_df(spark, records))
    assert rows(incidents_df.select("count", "offences")) == [(7, 5)]
