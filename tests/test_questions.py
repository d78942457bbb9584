"""Test the standard questions and the report on 14 synthetic rows with hand-computed results."""

import csv
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from blotter.analyses import charts, questions
from blotter.analyses.report import Report
from blotter.functions.geo import DOWNTOWN_B
from blotter.operators.ranking import get_top_keys, within_top_groups
from blotter.operators.tally import Tally
from blotter.plans import questions as jobs
from blotter.plans.definitions import RECORDS, TEXT_COLUMN_LIST
from blotter.sources.views import run_sql
from tests.builders import make_df
from tests.compare import get_physical_plan, run_duckdb_query, rows

EDGE_CASES = """\
incidntnum,category,dayofweek,date_text,time_text,pddistrict,x,y
1,LARCENY/THEFT,Sunday,01/04/2015,00:00,SOUTHERN,-122.4250,37.7600
2,LARCENY/THEFT,Sunday,01/04/2015,23:59,SOUTHERN,-122.4220,37.7738
3,ASSAULT,Sunday,01/04/2015,12:00,SOUTHERN,-122.4313,37.7600
4,ASSAULT,Sunday,12/25/2016,09:15,SOUTHERN,-122.4000,37.7800
5,FRAUD,Sunday,12/31/2017,23:30,SOUTHERN,-122.4150,37.7800
6,FRAUD,Monday,01/01/2018,00:10,MISSION,-122.4250,37.7600
7,LARCENY/THEFT,Tuesday,12/15/2015,08:00,MISSION,-122.4500,37.7300
8,ASSAULT,Friday,12/15/2017,18:05,MISSION,-122.4500,37.7300
8,ASSAULT,Friday,12/15/2017,18:05,MISSION,-122.4500,37.7300
9,larceny/theft,Thursday,12/15/2016,08:45,DISTRICT_0,-122.4500,37.7300
10,ARSON,Wednesday,12/31/2014,22:00,DISTRICT_0,-122.4500,37.7300
11,ARSON,Tuesday,01/01/2019,01:00,NORTHERN,-122.4500,37.7300
12,,Sunday,03/08/2015,02:30,NORTHERN,,
13,FRAUD,Sunday,01/05/2015,10:00,,-122.4250,37.7600
"""


@pytest.fixture(scope="module")
def records(spark):
    reader = csv.DictReader(EDGE_CASES.splitlines())
    return make_df(
        spark, ({name: value or None for name, value in row.items()} for row in reader)
    )


def test_nulls_and_case_variants_form_separate_groups(records):
    assert rows(questions.category_counts().over(records)) == [
        ("ASSAULT", 4),
        ("FRAUD", 3),
        ("LARCENY/THEFT", 3),
        ("ARSON", 2),
        ("larceny/theft", 1),
        (None, 1),
    ]


def test_wide_bounding_box_has_no_eastern_bound(records):
    bounded_rows = [("2015", "01/04", 1), ("2017", "12/31", 1)]
    assert (
        rows(questions.weekday_area_by_year_day(box=DOWNTOWN_B).over(records))
        == bounded_rows
    )
    wide_rows = rows(questions.weekday_area_by_year_day().over(records))
    assert wide_rows == sorted([*bounded_rows, ("2016", "12/25", 1)])


def test_filter_uses_dayofweek_column_and_excludes_box_edges(records):
    assert rows(questions.weekday_area_by_date().over(records)) == [
        (date(2015, 1, 4), "Sunday", 2),
        (date(2015, 1, 5), "Sunday", 1),
    ]


def test_substring_and_parsed_months_match_on_valid_dates(records):
    substring_rows = rows(questions.monthly_counts_text().over(records))
    parsed_rows = rows(questions.monthly_counts().over(records))
    assert [
        (int(year), int(month), count) for month, year, count in substring_rows
    ] == parsed_rows
    assert sum(count for *_, count in parsed_rows) == 12


def test_months_by_volume_has_no_upper_year_bound(records):
    assert rows(questions.months_by_volume(2017).over(records)) == [
        ("01/2018", 1),
        ("01/2019", 1),
    ]


def test_holiday_span_sorts_december_before_january(records):
    assert rows(questions.holiday_span_hourly_counts().over(records)) == [
        ("22", "12/31", 1),
        ("23", "12/31", 1),
        ("00", "01/01", 1),
        ("01", "01/01", 1),
    ]


def test_parameters_override_defaults(records):
    arson_df = questions.monthly_category_counts("ARSON", [2019]).over(records)
    assert rows(arson_df) == [("2019", "01", 1)]
    assert rows(questions.hours_by_volume("03/08/2015").over(records)) == [("02", 1)]
    northern_df = questions.district_category_hour_counts(["NORTHERN"]).over(records)
    assert rows(northern_df) == [(None, 2, 1), ("ARSON", 1, 1)]


def test_top_groups_are_limited_to_k_despite_ties(records):
    assert rows(get_top_keys(records, "pddistrict", 3)) == [
        (1, "SOUTHERN"),
        (2, "MISSION"),
        (3, "DISTRICT_0"),
    ]
    assert within_top_groups(records, "pddistrict", 3).count() == 11


@pytest.mark.parametrize("k", [5, 5000])
def test_null_can_be_a_top_group(records, k):
    assert within_top_groups(records, "pddistrict", k).count() == 14


@pytest.mark.parametrize(
    "name", ["category_counts", "district_counts", "top_districts"]
)
def test_sql_view_matches_dataframe_api(odd_records, name):
    sql_df = run_sql(
        odd_records, getattr(jobs, f"{name.upper()}_SQL"), view="incidents"
    )
    assert rows(sql_df) == rows(getattr(questions, name)().over(odd_records))


def test_report_results_match_standalone_queries(odd_records):
    report = Report(odd_records.repartition(5))
    assert len(report.results) == 15
    for name, spec in questions.standard_questions().items():
        expected_df = spec.over(odd_records)
        assert report.results[name].dtypes == expected_df.dtypes
        assert rows(report.results[name]) == rows(expected_df)
    assert rows(report.chart_series()) == rows(charts.chart_series(odd_records))


def test_report_and_charts_each_scan_input_once(spark, records):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report = Report(records.mapInArrow(count_rows, records.schema))
    assert report.combined().count() > report.chart_series().count() > 0
    assert rows_read.value == 14
    assert (
        charts.chart_series(records.mapInArrow(count_rows, records.schema)).count() > 0
    )
    assert rows_read.value == 28


def test_report_accepts_custom_count_specs(records):
    overrides = {
        "top_districts": questions.top_districts(1),
        "repeats": Tally.by("incidntnum", "x", "y", having=col("count") > 1),
    }
    combined_df = Report(records, overrides).combined()
    assert rows(combined_df.filter(col("analysis").isin(*overrides))) == [
        ("repeats", 1, "8", "-122.4500", "37.7300", 2),
        ("top_districts", 1, "SOUTHERN", None, None, 5),
    ]


def test_local_charts_are_sorted_in_plot_order(records):
    tables = charts.local_charts(charts.chart_series(records))
    assert list(tables["district_counts"]["count"]) == [5, 4, 2, 2, 1]
    assert tables["district_counts"]["label"].isna().tolist() == [False] * 4 + [True]
    assert tables["hours_by_volume"].to_dict("records") == [
        {"position": 1, "label": "18", "count": 2, "height": 2.0}
    ]


def test_preview_returns_source_rows_within_year_range(spark, data_dir):
    query = f"SELECT {TEXT_COLUMN_LIST}, day, month, year FROM {RECORDS} WHERE year BETWEEN 2015 AND 2018"
    eligible_rows = Counter(run_duckdb_query(data_dir, query))
    preview_rows = Counter(rows(jobs.preview_rows(spark, data_dir)))
    assert preview_rows <= eligible_rows
    assert preview_rows.total() == min(5, eligible_rows.total())


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(jobs.hours_by_volume(spark, odd_dir))
    assert "ReadSchema: struct<date_text:string,time_text:string>" in plan
    assert "EqualTo(date_text,12/15/2017)" in plan
    assert "partial_count" in plan


def test_bounding_box_filter_is_pushed_down_for_numeric_coordinates(
    spark, records, tmp_path
):
    numeric_df = records.withColumns({name: col(name).cast("double") for name in "xy"})
    numeric_df.write.parquet(str(tmp_path / "numeric"))
    counts_df = questions.weekday_area_by_date().over(
        spark.read.parquet(str(tmp_path / "numeric"))
    )
    assert re.search(
        r"PushedFilters:.*GreaterThan\(x,-122.4313\)", get_physical_plan(counts_df)
    )
    assert rows(counts_df) == rows(questions.weekday_area_by_date().over(records))


def test_top_groups_avoid_full_sort_and_record_shuffle(spark, odd_dir):
    plan = get_physical_plan(jobs.within_top_groups(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin LeftSemi" in plan
