"""Test that repair fixes known data errors and changes nothing else. The errors are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from blotter.maintenance.repair import repair
from blotter.maintenance.validation import with_rejection_reasons
from blotter.plans.quality import repair_records
from blotter.sources.tables import read_incidents, read_table
from tests.builders import make_df, make_record
from tests.compare import assert_same_rows, rows

REPAIRABLE_RECORDS = [
    {},
    {"category": "burglary "},
    {"dayofweek": "Fri"},
    {"dayofweek": " FRIDAY", "date_text": "3/4/2016"},
    {"date_text": "03/04/16"},
    {"date_text": "3/04/16 9:30"},
    {"date_text": "2016-03-04 12:00:00"},
    {"date_text": "03/04/2016 "},
    {"time_text": "7:05"},
    {"time_text": "0705"},
    {"time_text": "7:05:59"},
    {"pddistrict": " Mission", "resolution": "none"},
    {"address": "B av / a ST "},
    {"x": "122.44", "location_text": "(37.76, 122.44)"},
    {"x": "37.76 ", "y": "-122.44", "location_text": "(-122.44, 37.76)"},
]

UNREPAIRABLE_RECORDS = [
    {"date_text": "2/30/2016", "dayofweek": "Sunny"},
    {"date_text": "01/01/1970", "dayofweek": "Sunday"},
    {"date_text": "03/04/16", "dayofweek": "Monday"},
    {"date_text": "03/04/16", "dayofweek": None},
    {"dayofweek": "S"},
    {"date_text": "", "time_text": "24:00"},
    {"time_text": "UNK", "x": "n/a"},
    {"x": "0", "y": "0"},
    dict.fromkeys(make_record()),
]


def test_fixes_repairable_values_and_lists_repaired_columns(spark):
    clean_record = make_record(address="A ST / B AV")
    repaired_df = repair(
        make_df(
            spark, [{**clean_record, **overrides} for overrides in REPAIRABLE_RECORDS]
        )
    )
    expected = [
        (*clean_record.values(), ",".join(overrides))
        for overrides in REPAIRABLE_RECORDS
    ]
    assert_same_rows(rows(repaired_df), expected)


def test_leaves_unrepairable_values_for_validation(spark):
    records = [
        {**make_record(address="PIER 3"), **overrides}
        for overrides in UNREPAIRABLE_RECORDS
    ]
    assert_same_rows(
        rows(repair(make_df(spark, records))), [(*row.values(), "") for row in records]
    )


def test_weekday_determines_century_and_is_normalised_even_with_invalid_date(spark):
    cases = [("03/04/99", "Thursday"), ("03/04/99", "wed"), ("02/30/2016", "SUNDAY")]
    repaired_df = repair(
        make_df(spark, [make_record(date_text=d, dayofweek=w) for d, w in cases])
    )
    expected = [
        ("03/04/1999", "Thursday"),
        ("03/04/2099", "Wednesday"),
        ("02/30/2016", "Sunday"),
    ]
    assert_same_rows(rows(repaired_df.select("date_text", "dayofweek")), expected)


def test_preserves_casing_of_clean_block_address(spark):
    addresses = ["100 Block of TEST ST", "100 block of test st"]
    repaired_df = repair(
        make_df(spark, [make_record(address=address) for address in addresses])
    )
    expected = [(addresses[0], ""), (addresses[0], "address")]
    assert_same_rows(rows(repaired_df.select("address", "repairs")), expected)


def test_skips_initcap_for_clean_weekday_and_split_for_block_address(
    spark, monkeypatch
):
    fail_if_evaluated = raise_error("a clean value was worked on")
    monkeypatch.setattr(F, "initcap", lambda *_: fail_if_evaluated.cast("string"))
    monkeypatch.setattr(F, "split", lambda *_: fail_if_evaluated.cast("array<string>"))
    assert rows(repair(make_df(spark, [make_record()]))) == [
        (*make_record().values(), "")
    ]


def test_intersection_requires_slash_surrounded_by_spaces(spark):
    cases = {
        None: None,
        "": "",
        " ": "",
        "/": "/",
        "b/a": "B/A",
        "b  / a": "A / B",
        "b /": "B /",
    }
    repaired_df = repair(
        make_df(spark, [make_record(address=text, descript=text) for text in cases])
    )
    assert dict(rows(repaired_df.select("descript", "address"))) == cases


def test_repair_is_idempotent(spark, data_dir):
    repaired_twice_df = repair(repair_records(spark, data_dir).drop("repairs"))
    assert (
        repaired_twice_df.filter("repairs = ''").count()
        == read_incidents(spark, data_dir).count()
    )


def test_repair_reduces_validation_failures(spark, sample_dir):
    records_df = read_incidents(spark, sample_dir)
    districts_df = read_table(spark, sample_dir, "districts")
    rejected_before, rejected_after = (
        with_rejection_reasons(df, districts_df).filter("reasons != 'ok'").count()
        for df in (records_df, repair(records_df))
    )
    assert rejected_after < 0.8 * rejected_before
