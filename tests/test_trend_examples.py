"""Tests for time series jobs, using small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from tests.builders import make_message, date_fields, make_record
from tests.compare import assert_same_rows, rows


def make_records_by_date(counts: dict[str | None, int], **overrides) -> list[dict]:
    return [
        make_record(date_text=date_text, **overrides)
        for date_text, n in counts.items()
        for _ in range(n)
    ]


def make_monthly_records(first_year: int, counts: list[int], **overrides) -> list[dict]:
    """Build `counts[i]` records for month i, starting in January and spread over days 1 to 7."""
    return [
        make_record(
            **date_fields(date(first_year + offset // 12, offset % 12 + 1, i % 7 + 1)),
            **overrides,
        )
        for offset, count in enumerate(counts)
        for i in range(count)
    ]


def test_year_over_year_fills_missing_months_and_avoids_division_by_zero(run_job):
    records = make_records_by_date(
        {"03/01/2014": 2, "03/09/2015": 3}
    ) + make_records_by_date({"03/31/2015": 1}, category=None)
    result = run_job(
        "monthly_year_over_year",
        records + make_records_by_date({"03/01/2019": 1}, category="LATER"),
    )
    assert result.count() == 2 * 48
    expected = [
        ("BURGLARY", 2015, 3, 3, 2, 0.5, 0.75),
        (None, 2015, 3, 1, 0, None, 0.25),
        ("BURGLARY", 2016, 3, 0, 3, -1.0, None),
        (None, 2016, 3, 0, 1, -1.0, None),
    ]
    assert_same_rows(rows(result.filter("count + prior_count > 0")), expected)


def test_category_shift_splits_periods_at_year_boundaries(run_job):
    records = make_records_by_date(
        {"12/31/2012": 9, "12/31/2014": 1, "01/01/2015": 2, "01/01/2018": 3}
    )
    result = run_job(
        "category_shift_since_2015",
        records + make_records_by_date({"12/31/2018": 1}, category=None),
    )
    expected = [
        ("BURGLARY", 1 / 730, 2 / 1096, 3 / 365, 1460 / 1096, 1644 / 365),
        (None, 0.0, 0.0, 1 / 365, None, None),
    ]
    assert_same_rows(rows(result), expected)


def test_trend_fit_is_exact_for_linear_series_and_r_squared_is_null_for_constant_series(
    run_job,
):
    records = make_monthly_records(2015, list(range(48))) + make_monthly_records(
        2015, [2] * 48, pddistrict=None
    )
    expected = [("MISSION", "BURGLARY", 1128, 1.0, 0.0, 1.0)]
    expected += [(None, "BURGLARY", 96, 0.0, 2.0, None)]
    assert_same_rows(rows(run_job("category_trend_fit", records)), expected)


@pytest.mark.parametrize("months", [6, 12])
def test_level_shifts_finds_change_point_and_ignores_series_start_and_placeholder_dates(
    run_job, months
):
    records = make_monthly_records(
        2015, [20] * 42 + [60] * months
    ) + make_records_by_date({"01/01/1970": 500})
    records += make_monthly_records(2015, [50] * (42 + months), category="FLAT")
    score = 40 * months / sqrt(80 * months)
    expected = [("BURGLARY", "rise", 2018, 7, 20 * months, 60 * months, score, months)]
    assert_same_rows(rows(run_job("category_level_shifts", records)), expected)


def test_recurring_monthly_dip_is_attributed_to_seasonality_not_trend(run_job):
    records = make_monthly_records(2015, ([21] * 11 + [9]) * 3) + make_records_by_date(
        {"01/01/1970": 5}, category="STRAY"
    )
    result = run_job(
        "seasonal_adjustment",
        records + make_records_by_date({"01/01/2015": 1}, category=None),
    )
    assert result.count() == 2 * 36
    expected = [
        ("BURGLARY", 2015, 6, 21, None, 1.05, 20.0, None),
        ("BURGLARY", 2015, 7, 21, 20.0, 1.05, 20.0, 1.0),
        ("BURGLARY", 2015, 12, 9, 20.0, 0.45, 20.0, 1.0),
        (None, 2015, 6, 0, None, None, None, None),
        (None, 2015, 7, 0, 1 / 24, None, None, None),
        (None, 2015, 12, 0, 0.0, None, None, None),
    ]
    assert_same_rows(
        rows(result.filter("year = 2015 AND month IN (6, 7, 12)")), expected
    )


def test_count_equal_to_threshold_is_not_a_spike(run_job):
    baseline = {
        f"{date(2014, 12, 4) + timedelta(offset):%m/%d/%Y}": 2
        for offset in range(0, 28, 2)
    }
    records = make_records_by_date(baseline | {"01/01/2015": 4}) + make_records_by_date(
        baseline | {"01/01/2015": 5}, pddistrict="B"
    )
    result = run_job(
        "daily_district_spikes",
        records + make_records_by_date({"01/01/2015": 9}, pddistrict=None),
    )
    assert result.count() == 2 * 1461
    first_day_rows = rows(result.filter("day = DATE '2015-01-01'").drop("day"))
    assert_same_rows(
        first_day_rows, [("MISSION", 4, 1.0, 1.0, False), ("B", 5, 1.0, 1.0, True)]
    )


def test_observance_uplift_uses_same_weekday_baseline_across_year_boundary(run_job):
    observances = [
        {
            "observance_id": 1,
            "observance_name": "EVE",
            "month_day": "12/31",
            "only_year": 2018,
        },
        {"observance_id": 2, "month_day": "02/29"},
    ]
    records = make_records_by_date(
        {"12/31/2018": 3, "01/28/2019": 2, "02/04/2019": 7, "12/30/2018": 7}
    )
    expected = [(1, date(2018, 12, 31), "EVE", 3, 0.25, 12.0)]
    expected += [(2, date(2016, 2, 29), None, 0, 0.0, None)]
    assert_same_rows(
        rows(run_job("observance_uplift", records, observances=observances)), expected
    )


def test_downtown_comparison_requires_sunday_date_and_label_and_excludes_box_boundaries(
    run_job,
):
    sunday_fields = {"date_text": "01/04/2015", "dayofweek": "Sunday", "y": "37.7738"}
    records = [
        make_record(**sunday_fields, x=x)
        for x in ("-122.422", "-122.4213", "-122.40", "-122.4313")
    ]
    records += [
        {**records[0], "dayofweek": "Sun"},
        {**records[0], "date_text": "01/05/2015"},
    ]
    result = run_job("downtown_sunday_comparison", records)
    assert result.count() == 209
    assert rows(result.filter("box_a + box_b_wide > 0")) == [
        (date(2015, 1, 4), 1, 3, 2)
    ]


def test_reconciles_monthly_counts_across_three_date_parsing_variants(run_job):
    records = make_records_by_date(
        {"02/01/2016": 1, "2/1/2016": 2, "02/30/2016": 4, "02/01/2016 9:30": 8}
    )
    records += make_records_by_date({None: 1})
    result = run_job(
        "monthly_variant_reconciliation",
        records + make_records_by_date({"03/01/2016": 1}),
    )
    assert result.filter("agree").count() == 47
    assert rows(result.filter("NOT agree")) == [(2016, 2, 13, 7, 1, False)]


def test_restated_counts_carry_forward_on_days_without_changes(run_job):
    feed = [
        make_message(1, "2019-07-01 09:00", "insert", 1, category="A"),
        make_message(2, "2019-07-03 09:00", "update", 1, category=None),
        make_message(3, "2019-07-04 09:00", "delete", 99),
    ]
    result = run_job("restated_daily_counts", [], incident_feed=feed)
    actual = {(row.category, row.day.day): row[2:] for row in result.collect()}
    assert [actual["A", day] for day in (1, 2, 3, 4)] == [
        (1, 0, 1),
        (0, 0, 1),
        (0, 1, 0),
        (0, 0, 0),
    ]
    assert [actual[None, day][2] for day in (1, 2, 3, 4)] == [0, 0, 1, 1]
    assert len(actual) == 8


def test_time_to_resolution_uses_first_resolution_and_censors_unresolved_cases(run_job):
    feed = [
        make_message(n, "2019-07-01 12:00", "insert", n, resolution=" none")
        for n in range(1, 6)
    ]
    feed += [
        make_message(11, "2019-07-02 11:59", "update", 1, resolution="ARREST"),
        make_message(12, "2019-07-02 12:00", "delete", 2),
        make_message(13, "2019-07-02 13:00", "update", 2, resolution="ARREST"),
        make_message(14, "2019-07-02 13:00", "update", 3, resolution=" "),
        make_message(15, "2019-07-04 12:00", "update", 3, resolution="unfounded"),
        make_message(0, "2019-07-01 12:00", "update", 5),
    ]
    result = run_job("time_to_resolution", [], incident_feed=feed * 2).drop("category")
    assert_same_rows(
        rows(result), [(0, 4, 1, 0, 0.75), (1, 3, 0, 1, 0.75), (3, 2, 1, 1, 0.375)]
    )
