"""Test the address, offence and text jobs on small inputs with hand-computed results."""

from datetime import date

from blotter.sources.views import run_sql
from tests.builders import make_df, make_record
from tests.compare import assert_same_rows, rows


def make_records_at_addresses(addresses, **overrides) -> list[dict]:
    return [make_record(address=address, **overrides) for address in addresses]


def test_top_addresses_are_limited_to_ten_with_cumulative_share_of_district_total(
    run_job,
):
    records = make_records_at_addresses(
        [*"ZZaJIHGFEDCBA", None]
    ) + make_records_at_addresses("Z", pddistrict=None)
    expected = [
        ("MISSION", rank, address, 1 + (rank == 1), (rank + 1) / 13)
        for rank, address in enumerate("ZABCDEFGHI", 1)
    ]
    assert_same_rows(rows(run_job("top_addresses_per_district", records)), expected)


def test_concentration_includes_exact_half_and_is_zero_for_uniform_distribution(
    run_job,
):
    records = make_records_at_addresses(
        [*"AAAABBCD", None]
    ) + make_records_at_addresses("ABC", category=None)
    expected = [("BURGLARY", 8, 4, 1, 20 / 64), (None, 3, 3, 2, 0.0)]
    assert_same_rows(rows(run_job("address_concentration", records)), expected)


def test_streets_are_parsed_from_blocks_and_intersections_case_insensitively(run_job):
    addresses = [
        " 100 block of a st",
        "A ST / B AV",
        "b av/a st ",
        "A ST / A ST",
        "/ C",
    ]
    addresses += ["PIER", None]
    expected = [("A ST", 1, 3), ("B AV", 0, 2), ("C", 0, 1)]
    assert_same_rows(
        rows(run_job("street_counts", make_records_at_addresses(addresses))), expected
    )


def test_missing_position_is_imputed_with_address_mode_and_lowest_on_ties(run_job):
    records = [
        make_record(address="A", x=x) for x in ("-122.44", "-122.440 ", "-122.45", "0")
    ]
    records += [make_record(address="B", x=x) for x in ("-122.41", "-122.42", None)]
    records += [
        make_record(address=None),
        *make_records_at_addresses([None, "C"], x="NaN"),
    ]
    expected = [("A", -122.44, 37.76, 2), ("B", -122.42, 37.76, 1)]
    expected += [(None, None, None, 0), ("C", None, None, 0)]
    assert_same_rows(
        rows(run_job("fill_missing_positions", records).drop("record_id")), expected
    )


def test_gaps_ignore_duplicates_and_dst_and_include_exactly_one_week(run_job):
    timestamps = [
        "08 12:00",
        "08 12:00",
        "08 12:10",
        "15 12:10",
        "22 12:11",
        "22 12:31",
        "23 24:00",
    ]
    records = [
        make_record(date_text=f"03/{text[:2]}/2016", time_text=text[3:])
        for text in timestamps
    ]
    result_df = run_job(
        "repeat_address_gaps", records + make_records_at_addresses(["ONCE", "ONCE"])
    )
    assert rows(result_df.drop("address")) == [(5, 10, 5050.0, 3)]


def test_frequent_category_sets_require_min_support_of_five(run_job):
    incidents = ["ABC"] * 4 + ["ABB", "A", "C", "D"]
    records = [
        make_record(incidntnum=str(number), category=category)
        for number, categories in enumerate(["ABC", *incidents])
        for category in categories
    ]
    assert_same_rows(
        rows(run_job("frequent_category_sets", records)), [("A|B", 2, 5, 4 / 3)]
    )


def test_offences_are_aggregated_by_incident(run_job):
    arson_record = make_record(
        incidntnum="7", category="ARSON", date_text="01/02/2017", resolution="ARREST"
    )
    records = [make_record(incidntnum="7"), make_record(incidntnum="7"), arson_record]
    records += [
        make_record(incidntnum="8", category=None, date_text="", resolution=None)
    ] * 2
    records += [make_record(incidntnum=number) for number in (None, "", "000")]
    expected = [
        ("7", 3, 2, "ARSON|BURGLARY", date(2016, 3, 4), date(2017, 1, 2), True),
        ("8", 2, 1, None, None, None, False),
    ]
    assert_same_rows(rows(run_job("collapse_to_incidents", records)), expected)


def test_duplicate_reports_require_two_valid_incident_numbers_and_matching_fields(
    run_job,
):
    records = [make_record(incidntnum=number) for number in ("5", "5", "3", "000")]
    records += [make_record(incidntnum="9", time_text="07:06")] * 2
    records += [make_record(incidntnum=number, address=None) for number in "12"]
    [duplicate] = rows(run_job("duplicate_reports", records))
    assert duplicate[1:] == (
        date(2016, 3, 4),
        "07:05",
        "BURGLARY",
        "SHED ENTERED",
        2,
        3,
        "3",
        "5",
    )


def test_column_profile_counts_code_points_and_handles_all_null_column(run_job):
    values = [None, None, None, "", " ", "b", "b", "B", "B", "é😀é"]
    result_df = run_job(
        "column_profile", [make_record(category=value, x=None) for value in values]
    )
    profiles = {row[0]: row[1:] for row in rows(result_df)}
    assert len(profiles) == 12
    assert profiles["category"] == (3, 2, 5, 3, "B", 2)
    assert profiles["x"] == (10, 0, 0, None, None, 0)


def test_numeric_cast_accepts_only_finite_decimal_strings(spark, run_job):
    invalid_values = [
        "1e999",
        "NaN\t",
        "0x1p3",
        "Infinity",
        "1.5f",
        "n/a",
        "",
        "-",
        None,
    ]
    records = [
        make_record(x=text) for text in [*invalid_values, " -1.5e2 ", "-150.", ".5"]
    ]
    expected = [(None, 9), (-150.0, 2), (0.5, 1)]
    assert_same_rows(rows(run_job("cast_numeric", records).drop("lat")), expected)
    query = "SELECT lon, count(*) FROM typed_incident_records GROUP BY lon"
    assert_same_rows(rows(run_sql(make_df(spark, records), query)), expected)
