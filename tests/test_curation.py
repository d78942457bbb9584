"""Test that curation writes most of a month's rows without a shuffle and shuffles only the rest."""

from blotter.maintenance.curation import CuratedRecords
from tests.builders import make_df, make_record, write_rows
from tests.compare import assert_same_rows, rows
from tests.shuffles import reading_less_than, shuffling_less_than, make_wide_records


def build_curated_table(spark, base_dir, records):
    """Build a curated table from `records`, with an empty change feed and an empty CSV export."""
    write_rows(base_dir / "records.parquet", "incidents", records)
    (base_dir / "a.csv").write_text("Category\n")
    table = CuratedRecords(spark, base_dir / "t")
    table.curate(
        spark.read.parquet(str(base_dir / "records.parquet")),
        make_df(spark, [], "incident_feed"),
        make_df(spark, [{"pddistrict": "MISSION"}], "districts"),
        str(base_dir / "a.csv"),
    )
    return table


def test_shuffles_only_duplicates_missing_positions_and_other_months(spark, tmp_path):
    records = make_wide_records(6000)
    records += [{**record, "category": "burglary"} for record in records[:30]]
    records += [
        make_record(record_id=-1, x="0"),
        make_record(record_id=-2, time_text="UNK"),
    ]
    records += [
        make_record(record_id=-3, date_text="04/01/2016", x="-122.41"),
        make_record(date_text=None),
    ]
    write_rows(tmp_path / "records.parquet", "incidents", records)
    (tmp_path / "a.csv").write_text("Category\n")
    inputs = (
        spark.read.parquet(str(tmp_path / "records.parquet")),
        make_df(spark, [], "incident_feed"),
        make_df(spark, [{"pddistrict": "MISSION"}], "districts"),
    )

    table = CuratedRecords(spark, tmp_path / "t")
    with shuffling_less_than(spark, wide_rows=600):
        table.curate(*inputs, str(tmp_path / "a.csv"))
    expected = [
        ("incidents", 2016, 3, 6032, 30, 30, 1, 1, 6001),
        ("incidents", 2016, 4, 1, 0, 0, 0, 0, 1),
        ("incidents", None, None, 1, 0, 0, 0, 1, 0),
    ]
    assert_same_rows(rows(table.account()), expected)
    assert rows(table.published().filter("record_id = -1").select("x")) == [
        ("-122.44",)
    ]
    quarantined_rows = rows(table.quarantined().select("record_id", "reasons"))
    assert_same_rows(quarantined_rows, [(-2, "bad_time"), (1, "bad_date")])


def test_scans_source_once_and_repaired_records_four_times(spark, tmp_path):
    records = [make_record(record_id=i) for i in range(6000)] + [
        make_record(),
        make_record(x=None),
    ]
    with reading_less_than(spark, rows=5 * len(records) + 100):
        table = build_curated_table(spark, tmp_path, records)
    assert rows(table.account()) == [("incidents", 2016, 3, 6002, 0, 1, 1, 0, 6001)]


def test_position_imputation_ignores_dropped_duplicates(spark, tmp_path):
    records = [make_record(record_id=None, address="A", x="-122.45")] * 5
    records += [make_record(address="A", x=text) for text in ("-122.41", "-122.410")]
    records += [make_record(address="B", x="-122.41")] * 3 + [
        make_record(address="B", x="-122.42")
    ]
    records += [make_record(address=None), dict.fromkeys(make_record())] * 2
    records += [
        make_record(record_id=9, address=address, x="0")
        for address in ("A", "B", "C", None)
    ] * 4
    table = build_curated_table(spark, tmp_path, records)
    imputed_df = table.published().filter("record_id = 9").select("address", "x")
    assert_same_rows(rows(imputed_df), [("A", "-122.41"), ("B", "-122.42")])
    quarantined_df = (
        table.quarantined().filter("record_id = 9").select("address", "reasons")
    )
    assert_same_rows(
        rows(quarantined_df), [("C", "bad_position"), (None, "bad_position")]
    )
    expected = [("incidents", 2016, 3, 29, 0, 19, 2, 2, 8)]
    expected += [("incidents", None, None, 2, 0, 1, 0, 1, 0)]
    assert_same_rows(rows(table.account()), expected)


def test_empty_input_produces_empty_audit_summary(spark, tmp_path):
    assert rows(build_curated_table(spark, tmp_path, []).account()) == []
