"""Tests for column functions on dirty input. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import hour, lit, size

from blotter.functions import csv_text, temporal, text
from blotter.functions.geo import CITY, Box, City
from tests.compare import rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that checks column functions against an input-to-outputs mapping.

    Parametrized to run with ANSI mode on and off.
    """
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(functions, expected):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], "value string"
        )
        result_df = input_df.select(
            "value", *(function("value") for function in functions)
        )
        assert {row[0]: row[1:] for row in rows(result_df)} == expected

    return assert_outputs


def test_date_slicing_parsing_and_splitting(check):
    functions = [
        temporal.slice_month,
        temporal.slice_year,
        temporal.tail_year,
        temporal.parse_date,
        temporal.month_label,
        temporal.split_year,
    ]
    expected = {
        "03/04/2020": ("03", "2020", "2020", date(2020, 3, 4), "03/2020", 2020),
        "3/4/2020": ("3/", "20", "20", None, "3/2020", 2020),
        "02/30/2020": ("02", "2020", "2020", None, "02/2020", 2020),
        "03/04/2020 ": ("03", "2020", "2020 ", None, "03/2020 ", 2020),
        "03/04/2020 12:00": ("03", "2020", "2020 12:00", None, "03/2020 12:00", None),
        "2020-03-04": ("20", "3-04", "3-04", None, None, None),
        "": ("", "", "", None, None, None),
        None: (None,) * 6,
    }
    check(functions, expected)


def test_time_slicing_parsing_and_splitting(check):
    functions = [
        temporal.slice_hour,
        temporal.parse_hour,
        temporal.hour_label,
        temporal.minute_of_day,
    ]
    expected = {
        "07:05": ("07", 7, "07", 425),
        "23:59": ("23", 23, "23", 1439),
        "7:05": ("7:", None, "7", None),
        "24:00": ("24", None, "24", None),
        "07:05:09": ("07", None, "07", None),
        "UNK": ("UN", None, "UNK", None),
        None: (None,) * 4,
    }
    check(functions, expected)


def test_parsers_accept_custom_formats(check):
    functions = [
        lambda value: temporal.parse_date(value, "yyyy-MM-dd"),
        lambda value: hour(temporal.parse_time(value, "HHmm")),
    ]
    check(functions, {"2016-03-04": (date(2016, 3, 4), None), "0705": (None, 7)})


def test_occurred_at_does_not_shift_times_in_dst_gap(check):
    functions = [lambda value: temporal.occurred_at(value, lit("02:30"))]
    check(
        functions, {"03/08/2015": (datetime(2015, 3, 8, 2, 30),), "03/32/2015": (None,)}
    )


def test_on_annual_days_treats_wildcards_as_literals(check):
    functions = [lambda value: temporal.on_annual_days(value, ["12/25", "0_/01"])]
    check(functions, {"12/25/1999": (True,), "12/25": (False,), "01/01/2016": (False,)})


def test_to_number_parses_only_decimal_strings(check):
    expected = {" -122.4 ": (-122.4,), "3e1": (30.0,), "5.": (5.0,)}
    expected |= dict.fromkeys(["", "n/a", "NaN", "1.5f", "1,5", "-", None], (None,))
    check([text.to_number], expected)


def test_is_incident_number_rejects_placeholders(check):
    expected = {
        "00100": (True,),
        " 0": (True,),
        "000": (False,),
        "": (False,),
        None: (None,),
    }
    check([text.is_incident_number], expected)


def test_split_field_treats_separator_as_literal(check):
    functions = [lambda value: text.split_field(value, "|", 1)]
    check(functions, {"a|b|c": ("b",), "a|": ("",), "abc": (None,)})


def test_csv_line_validity_and_field_count(check):
    functions = [
        csv_text.is_well_formed,
        lambda value: size(csv_text.raw_fields(value)),
    ]
    expected = {
        ",,": (True, 3),
        'a,"b, ""c""",d': (True, 3),
        'a,"b, c': (False, 2),
        'a"b,c': (False, 2),
        '"a"b,c': (False, 2),
        '"' + 'x,""' * 50_000 + '"': (True, 1),
        "x," * 50_000: (True, 50_001),
    }
    check(functions, expected)


def test_box_excludes_boundary_points_and_missing_coordinates(spark):
    points = [
        (0.5, 0.5),
        (0.0, 0.5),
        (1.0, 0.5),
        (0.5, 0.0),
        (0.5, 1.0),
        (float("nan"), 0.5),
        (0.5, None),
    ]
    inside_df = spark.createDataFrame(points, "x double, y double").filter(
        Box(0, 1, 0, 1).holds("x", "y")
    )
    assert rows(inside_df) == [(0.5, 0.5)]


def test_grid_cell_ranges_match_city_bounds():
    assert (CITY.cell_columns, CITY.cell_rows) == (
        range(-61260, -61180),
        range(18850, 18910),
    )
    assert City(Box(0.001, 0.005, 0, 1), 1, 1).cell_columns == range(0, 3)
