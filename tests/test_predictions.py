"""Evaluate classifiers and forecasts on held-out years and against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from blotter.models import forecasts
from blotter.models.arrests import ArrestModel
from blotter.models.boundaries import DistrictMap
from blotter.models.categories import DescriptionClassifier, PlaceTimeClassifier
from blotter.models.risk import TRIGGER_TERMS, RiskModel
from blotter.plans import models as jobs
from blotter.plans.definitions import RECORDS
from blotter.sources.tables import read_table
from tests.builders import position_fields, make_df, date_fields, make_record
from tests.compare import assert_same_rows, run_duckdb_query, rows

IS_LISTED_DISTRICT = "coalesce(pddistrict IN (SELECT pddistrict FROM districts), false)"

# Classifier job -> (output columns, filter for the rows to score, training label expression).
CLASSIFIERS = {
    "predict_category": (
        "record_id, category, hour",
        "category IS NOT NULL AND year >= 2018",
        "category",
    ),
    "classify_description": (
        "record_id, descript, category",
        "category IS NULL OR year >= 2018",
        "category",
    ),
    "predict_district": (
        "record_id, x, y, pddistrict",
        f"placed AND (year >= 2018 OR NOT {IS_LISTED_DISTRICT})",
        f"if(placed AND {IS_LISTED_DISTRICT}, pddistrict, NULL)",
    ),
}


def earlier(data_dir, columns, condition="true"):
    return run_duckdb_query(
        data_dir,
        f"SELECT {columns} FROM {RECORDS} WHERE year < 2018 AND {condition} GROUP BY ALL",
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_every_eligible_row_gets_a_label_seen_in_training(spark, data_dir, name):
    columns, scoring_filter, label = CLASSIFIERS[name]
    predictions = rows(getattr(jobs, name)(spark, data_dir))
    expected = run_duckdb_query(
        data_dir, f"SELECT {columns} FROM {RECORDS} WHERE {scoring_filter}"
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert {row[-1:] for row in predictions} <= set(earlier(data_dir, label)) - {
        (None,)
    }


@pytest.mark.parametrize(
    "kind", [ArrestModel, DescriptionClassifier, DistrictMap, PlaceTimeClassifier]
)
def test_save_load_round_trip_preserves_predictions(spark, odd_records, tmp_path, kind):
    model = kind.fit(odd_records)
    model.save(str(tmp_path / "model"))
    loaded_model = kind.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        rows(loaded_model.predict(odd_records)), rows(model.predict(odd_records))
    )


def test_place_time_classifier_outperforms_hour_only_baseline(spark, sample_dir):
    mode_by_hour = dict(earlier(sample_dir, "hour, mode(category)"))
    predictions = jobs.predict_category(spark, sample_dir).collect()
    baseline_accuracy = fmean(
        row.category == mode_by_hour[row.hour] for row in predictions
    )
    assert (
        fmean(row.category == row.predicted for row in predictions) > baseline_accuracy
    )


def test_description_classifier_outperforms_exact_match_baseline(spark, sample_dir):
    mode_by_description = dict(earlier(sample_dir, "lower(descript), mode(category)"))
    predictions = jobs.classify_description(spark, sample_dir).dropna().collect()
    baseline_accuracy = fmean(
        row.category == mode_by_description.get(row.descript.lower(), "LARCENY/THEFT")
        for row in predictions
    )
    assert (
        fmean(row.category == row.predicted for row in predictions) > baseline_accuracy
    )


def test_description_classifier_ignores_case_and_does_not_truncate(spark):
    training_records = [make_record(descript="SHED ENTERED")] * 60
    training_records += [make_record(descript="BIN LIT", category="ARSON")] * 50
    texts = ["filler " * 5000 + "Bin lit", "shed entered", "never seen", None]
    predictions_df = DescriptionClassifier.fit(
        make_df(spark, training_records)
    ).predict(make_df(spark, [make_record(descript=text) for text in texts]))
    assert dict(rows(predictions_df.select("descript", "predicted"))) == dict(
        zip(texts, ["ARSON"] + ["BURGLARY"] * 3)
    )


def test_learned_boundaries_outperform_nearest_centroid_baseline(spark, sample_dir):
    centroids = earlier(
        sample_dir, "pddistrict, avg(lon), avg(lat)", f"placed AND {IS_LISTED_DISTRICT}"
    )

    def find_nearest_district(row):
        x, y = float(row.x), float(row.y)
        return min(
            centroids, key=lambda c: math.hypot((x - c[1]) * 88, (y - c[2]) * 111)
        )[0]

    district_names = [name for name, *_ in centroids]
    predictions = [
        row
        for row in jobs.predict_district(spark, sample_dir).collect()
        if row.pddistrict in district_names
    ]
    baseline_accuracy = fmean(
        row.pddistrict == find_nearest_district(row) for row in predictions
    )
    assert (
        fmean(row.pddistrict == row.predicted for row in predictions)
        > baseline_accuracy
    )


def test_reporting_desk_does_not_skew_nearby_district_predictions(spark):
    desk_records = [make_record(pddistrict="DESK", **position_fields(0, 0))] * 5000
    street_records = [
        make_record(pddistrict="STREETS", **position_fields(east, north))
        for east in range(200, 900, 90)
        for north in (-100, 20, 130)
    ]
    test_df = make_df(
        spark,
        [
            make_record(**position_fields(0, 0)),
            make_record(**position_fields(350, 240)),
        ],
    )
    predictions_df = DistrictMap.fit(
        make_df(spark, desk_records + street_records)
    ).predict(test_df)
    assert [row.predicted for row in predictions_df.orderBy("y").collect()] == [
        "DESK",
        "STREETS",
    ]


def test_every_held_out_outcome_gets_an_arrest_probability(spark, data_dir):
    predictions = rows(jobs.predict_arrest(spark, data_dir))
    query = f"""
        SELECT record_id, category, resolution LIKE 'ARREST%' FROM {RECORDS}
        WHERE resolution IS NOT NULL AND year >= 2018
    """
    assert_same_rows(
        [row[:-1] for row in predictions], run_duckdb_query(data_dir, query)
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_arrest_model_is_on_par_with_category_rate_baseline(spark, sample_dir):
    arrest_rates = dict(
        earlier(sample_dir, "category, avg((resolution LIKE 'ARREST%')::INTEGER)")
    )
    predictions = jobs.predict_arrest(spark, sample_dir).collect()
    baseline_brier_score = fmean(
        (arrest_rates.get(row.category, 0.2) - row.arrested) ** 2 for row in predictions
    )
    assert (
        fmean((row.probability - row.arrested) ** 2 for row in predictions)
        <= 1.01 * baseline_brier_score
    )


@pytest.mark.parametrize(
    ("resolution", "probability"), [("NONE", 0), ("ARREST", 1), (None, 0.5)]
)
def test_arrest_model_handles_single_class_or_unlabelled_data(
    spark, resolution, probability
):
    records_df = make_df(spark, [make_record(resolution=resolution)] * 500)
    assert ArrestModel.fit(records_df).predict(
        records_df
    ).first().probability == pytest.approx(probability, abs=0.01)


def test_daily_forecasts_cover_every_district_and_day(spark, data_dir):
    result = rows(jobs.forecast_daily_counts(spark, data_dir))
    query = f"""
        SELECT pddistrict, day, count(placed)
        FROM districts
        CROSS JOIN (SELECT DATE '2018-01-01' + i::INTEGER AS day FROM range(365) r(i))
        LEFT JOIN {RECORDS} USING (pddistrict, day) GROUP BY 1, 2
    """
    assert_same_rows([row[:-1] for row in result], run_duckdb_query(data_dir, query))
    active_districts = {name for (name,) in earlier(data_dir, "pddistrict")}
    assert all(
        0 <= row[-1] < math.inf if row[0] in active_districts else row[-1] == 0
        for row in result
    )


def test_daily_forecasts_outperform_weekday_mean_baseline(spark, sample_dir):
    totals = earlier(sample_dir, "pddistrict, isodow(day), count(*)", "year >= 2013")
    weekday_means = defaultdict(
        float, {(name, weekday): count / 261 for name, weekday, count in totals}
    )
    result = jobs.forecast_daily_counts(spark, sample_dir).collect()
    baseline_mse = fmean(
        (weekday_means[row.pddistrict, row.day.isoweekday()] - row.actual) ** 2
        for row in result
    )
    assert fmean((row.forecast - row.actual) ** 2 for row in result) < baseline_mse


def count_cells_by_month(data_dir):
    query = f"""
        SELECT (year - 2018) * 12 + month, cell_x, cell_y, count(*) FROM {RECORDS}
        WHERE placed AND day IS NOT NULL GROUP BY ALL
    """
    monthly_counts = defaultdict(Counter)
    for month, x, y, count in run_duckdb_query(data_dir, query):
        monthly_counts[month][x, y] = count
    return monthly_counts


def test_forecast_hotspots_only_include_cells_with_history(spark, data_dir):
    monthly_counts = count_cells_by_month(data_dir)
    result = rows(jobs.forecast_hotspots(spark, data_dir))
    for month in range(1, 13):
        seen_cells = {
            cell for m, cells in monthly_counts.items() if m < month for cell in cells
        }
        hotspots = {
            (x, y): (rank, actual) for m, rank, x, y, actual in result if m == month
        }
        assert set(hotspots) <= seen_cells
        assert sorted(rank for rank, _ in hotspots.values()) == list(
            range(1, min(50, len(seen_cells)) + 1)
        )
        assert all(
            actual == monthly_counts[month][cell]
            for cell, (_, actual) in hotspots.items()
        )


def test_forecast_hotspots_match_or_outperform_trailing_year_baseline(
    spark, sample_dir
):
    monthly_counts = count_cells_by_month(sample_dir)
    baseline_hits = 0
    for month in range(1, 13):
        trailing_year_counts = sum(
            (monthly_counts[month - lag] for lag in range(1, 13)), Counter()
        )
        baseline_hits += sum(
            monthly_counts[month][cell]
            for cell, _ in trailing_year_counts.most_common(50)
        )
    assert (
        jobs.forecast_hotspots(spark, sample_dir).agg(F.sum("actual")).first()[0]
        >= baseline_hits
    )


def test_forecasts_do_not_leak_future_data(spark, odd_dir, odd_records):
    districts_df = read_table(spark, odd_dir, "districts")
    future_spike_df = odd_records.union(
        make_df(
            spark,
            [make_record(date_text="12/05/2018", **position_fields(3000, -3000))] * 900,
        )
    )
    for forecast in (
        lambda df: forecasts.forecast_district_daily_counts(df, districts_df),
        forecasts.hotspots,
    ):
        assert_same_rows(
            rows(forecast(future_spike_df).drop("actual")),
            rows(forecast(odd_records).drop("actual")),
        )


def simulate_burglaries(branching_ratio):
    """Simulate three years of burglaries, each triggering a mean of ``branching_ratio`` nearby."""
    rng = random.Random(11)
    np_rng = np.random.default_rng(11)
    events = [
        (rng.gauss(0, 1500), rng.gauss(0, 1500), rng.randrange(1095))
        for _ in range(5000)
    ]
    for east, north, day in events:
        for _ in range(np_rng.poisson(branching_ratio)):
            events.append(
                (
                    east + rng.gauss(0, 40),
                    north + rng.gauss(0, 40),
                    day + rng.randint(1, 7),
                )
            )
    start = date(2015, 1, 1)
    return [
        make_record(**position_fields(x, y), **date_fields(start + timedelta(day)))
        for x, y, day in events
        if day < 1095
    ]


@pytest.mark.parametrize("offspring", [0.0, 0.35])
def test_risk_model_recovers_branching_ratio(spark, offspring):
    history = simulate_burglaries(offspring)
    model = RiskModel.fit(
        make_df(spark, [*history, make_record(date_text="01/01/1970")])
    )
    assert sum(model.shares.get(term, 0) for term in TRIGGER_TERMS) == pytest.approx(
        offspring, abs=0.04
    )
    assert model.shares["here_8_14"] < 0.02

    risks = model.next_day().collect()
    assert {row.day for row in risks} == {date(2017, 12, 31)}
    assert len(risks) == 4800
    assert sum(row.risk for row in risks) == pytest.approx(len(history) / 1095, rel=0.2)


def test_risk_model_supports_an_earlier_cutoff_date(spark):
    cutoff_day_record = make_record(
        **position_fields(6000, 6000), **date_fields(date(2016, 6, 30))
    )
    model = RiskModel.fit(
        make_df(spark, [*simulate_burglaries(0.35), cutoff_day_record]),
        until=date(2016, 6, 30),
    )
    northeast_df = model.next_day().filter("cell_x > -61190 AND cell_y > 18903")
    top_cell = northeast_df.orderBy(desc("risk")).first()
    assert (top_cell.day, top_cell.cell_x, top_cell.cell_y) == (
        date(2016, 7, 1),
        -61186,
        18907,
    )
    assert top_cell.triggered > 10 * top_cell.background


def test_risk_model_fits_all_sparse_burglaries_and_forecasts_day_after_last_record(
    spark,
):
    days = [date(2015, 1, 4)] + [
        date(2015, 1, 5) + timedelta(100 * step) for step in range(13)
    ]
    history = [
        make_record(**position_fields(400 * i, 0), **date_fields(day))
        for i, day in enumerate(days)
    ]
    history += [
        make_record(category="FRAUD", **date_fields(date(2018, 5, day)))
        for day in range(1, 7)
    ]
    risks = RiskModel.fit(make_df(spark, history)).next_day().collect()
    assert {row.day for row in risks} == {date(2018, 5, 7)}
    assert sum(row.risk for row in risks) == pytest.approx(14 / 20, rel=0.05)


def test_arrest_model_raises_when_not_converged(odd_records):
    with pytest.raises(RuntimeError, match="converged"):
        ArrestModel.fit(odd_records, max_steps=2)


def test_daily_forecast_training_includes_old_years(spark):
    old_records = [
        make_record(**date_fields(date(2009, 1, 1) + timedelta(day)))
        for day in range(365)
    ] * 2
    districts_df = make_df(
        spark, [{"pddistrict": "MISSION"}, {"pddistrict": "DUNES"}], "districts"
    )
    forecast_df = forecasts.forecast_district_daily_counts(
        make_df(spark, old_records), districts_df
    )
    levels_df = forecast_df.select("pddistrict", F.round("forecast", 6)).distinct()
    assert_same_rows(rows(levels_df), [("MISSION", 2.0), ("DUNES", 0.0)])


def test_risks_are_finite_and_non_negative(spark, data_dir):
    risks = jobs.self_exciting_risk_model(spark, data_dir).collect()
    assert len(risks) == (
        4800 if run_duckdb_query(data_dir, "SELECT 1 FROM incidents LIMIT 1") else 0
    )
    assert all(0 <= row.triggered <= row.risk < math.inf for row in risks)
