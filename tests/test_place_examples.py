"""Tests for district and spatial jobs, using small inputs with hand-computed results."""

import random
from datetime import date, timedelta
from itertools import product
from math import log, sqrt

import numpy as np

from tests.builders import position_fields, date_fields, make_record
from tests.compare import assert_same_rows, rows

_WEST, _SOUTH = -61260, 18850


def make_records_in_cell(column: int, row: int, count: int = 1, **values) -> list[dict]:
    """Return records at the centre of a grid cell, indexed from the city's south-west corner."""
    x, y = (repr((cell + 0.5) / 500) for cell in (_WEST + column, _SOUTH + row))
    return [make_record(x=x, y=y, **values)] * count


def make_records_at_hours(*hours: int, **values) -> list[dict]:
    return [make_record(time_text=f"{hour:02d}:30", **values) for hour in hours]


def point(east: float, north: float) -> tuple[float, float]:
    return tuple(map(float, position_fields(east, north).values()))


def make_square_area(area_id: int, side: float) -> dict:
    (x_min, y_min), (x_max, y_max) = point(0, 0), point(side, side)
    return dict(area_id=area_id, x_min=x_min, x_max=x_max, y_min=y_min, y_max=y_max)


def test_weekday_hour_matrix_uses_dayofweek_column(run_job):
    records = make_records_at_hours(7, 7, 24) + make_records_at_hours(
        7, dayofweek="Sunday", date_text="bad"
    )
    records += make_records_at_hours(0, pddistrict=None) + make_records_at_hours(
        9, dayofweek="Sun"
    )
    expected = [("MISSION", 7, 0, 0, 0, 0, 2, 0, 1), (None, 0, 0, 0, 0, 0, 1, 0, 0)]
    assert_same_rows(rows(run_job("weekday_hour_matrix", records)), expected)


def test_cube_distinguishes_subtotals_from_null_values(run_job):
    records = [
        make_record(),
        make_record(),
        make_record(category=None),
        make_record(category=None, incidntnum=None),
    ]
    result_df = run_job("district_category_year_cube", records)
    assert result_df.count() == 12
    expected = [(5, None, "BURGLARY", None, 2, 1), (5, None, None, None, 2, 1)]
    expected += [(2, "MISSION", None, 2016, 4, 1), (7, None, None, None, 4, 1)]
    assert_same_rows(rows(result_df.filter("level IN (2, 5, 7)")), expected)


def test_visit_hours_wrap_past_midnight_and_break_ties_by_earliest_hour(run_job):
    records = make_records_at_hours(
        23, 23, 0, 1, 12, 12, 12, date_text="12/15/2016"
    ) + make_records_at_hours(3, 3, 3, 3, 3)
    assert rows(run_job("safest_visit_hours", records)) == [("MISSION", 7, 2, 0, 23, 4)]


def test_patrol_allocation_assigns_remainder_to_earliest_tied_hours(run_job):
    records = make_records_at_hours(5, 9, category="B") + make_records_at_hours(
        5, category="A"
    )
    records += make_records_at_hours(9, 20, 20, category=None) + make_records_at_hours(
        1, pddistrict="EMPTY"
    )
    districts = [
        {"pddistrict": "MISSION", "officers": 5},
        {"pddistrict": "EMPTY", "officers": 0},
    ]
    result_df = run_job("patrol_allocation", records, districts=districts)
    assert result_df.count() == 24
    staffed_hours = rows(result_df.filter("assigned > 0").drop("pddistrict"))
    assert_same_rows(staffed_hours, [(5, 2, 2, "A"), (9, 2, 2, "B"), (20, 2, 1, None)])


def test_top_categories_returns_top_five_with_ratio_to_city_share(run_job):
    records = [make_record(category=name) for name in [*"FFaEDCBA", None]]
    records += [make_record(pddistrict="B", category="F")] * 2
    result_df = run_job("district_top_categories", records)
    expected = [("B", 1, "F", 2, 1.0, 2.5), ("MISSION", 1, "F", 2, 0.25, 0.625)]
    expected += [
        ("MISSION", rank, name, 1, 0.125, 1.25) for rank, name in enumerate("ABCD", 2)
    ]
    assert_same_rows(rows(result_df), expected)


def test_yearly_rates_are_null_without_positive_denominator(run_job):
    records = [
        make_record(resolution=text)
        for text in ("ARREST, BOOKED", "arrest", None, "NONE")
    ]
    districts = [
        {"pddistrict": "MISSION", "officers": 8, "residents": 2000},
        {"pddistrict": "DUNES", "residents": 0},
    ]
    records.append(make_record(pddistrict="UNLISTED"))
    result_df = run_job("district_yearly_rates", records, districts=districts)
    assert result_df.count() == 8
    expected = [
        ("MISSION", 2016, 4, 2.0, 0.5, 0.25),
        ("DUNES", 2016, 0, None, None, None),
    ]
    assert_same_rows(rows(result_df.filter("year = 2016")), expected)


def test_record_is_counted_in_every_area_that_strictly_contains_it(run_job):
    records = [
        make_record(**position_fields(*position))
        for position in ((50, 50), (100, 50), (0, 50))
    ]
    areas = [
        make_square_area(1, 100),
        make_square_area(2, 9000),
        make_square_area(3, -100),
        {"area_id": 4},
    ]
    result_df = run_job("area_weekday_counts", records, areas=areas)
    assert result_df.count() == 28
    expected = [(1, "Friday", None, 1), (2, "Friday", None, 2)]
    assert_same_rows(rows(result_df.filter("count > 0")), expected)


def test_area_displacement_detects_shift_to_buffer_zone(run_job):
    def make_records_on_date(
        date_text: str, num_inside: int, num_on_edge: int
    ) -> list[dict]:
        positions = (
            [(50, 50)] * num_inside
            + [(100, 50)] * num_on_edge
            + [(240, 240), (245, 245), (301, 50)]
        )
        return [
            make_record(date_text=date_text, **position_fields(*position))
            for position in positions
        ]

    records = (
        make_records_on_date("12/31/2017", 5, 0)
        + make_records_on_date("01/01/2018", 1, 2)
        + make_records_on_date("01/01/2019", 9, 9)
    )
    areas = [make_square_area(1, 100), make_square_area(2, 900), make_square_area(3, 0)]
    result_df = run_job("area_displacement", records, areas=areas)
    expected = [(1, 5, 1, 1, 3, 2, 2, -2.0, -0.5), (2, 8, 6, 0, 0, 0, 0, None, None)]
    assert_same_rows(rows(result_df), expected)


def test_boundary_points_belong_to_polygon_east_or_north_of_edge(run_job):
    corners = [(0, 0), (100, 0), (100, 100), (0, 100)]
    outlines = [
        {"pddistrict": name, "vertices": [point(x + x_offset, y) for x, y in corners]}
        for name, x_offset in (("MISSION", 0), ("EAST", 100), ("ANNEX", 150))
    ]
    positions = [(50, 50), (0, 0), (100, 50), (50, 100), (160, 50), (-30, -40)]
    records = [
        make_record(record_id=record_id, **position_fields(*position))
        for record_id, position in enumerate(positions)
    ]
    records += [
        make_record(record_id=6, pddistrict=None, **position_fields(50, 50)),
        make_record(x="n/a"),
    ]
    expected = [
        (2, "MISSION", "EAST", 0.0),
        (3, "MISSION", None, 0.0),
        (4, "MISSION", "ANNEX", 60.0),
        (5, "MISSION", None, 50.0),
        (6, None, "MISSION", None),
    ]
    result_df = run_job("district_boundary_audit", records, district_outlines=outlines)
    assert_same_rows(rows(result_df), expected)


def test_heatmap_keeps_undated_records_and_breaks_ties_by_category_name(run_job):
    records = (
        make_records_in_cell(0, 0, 3, category=None)
        + make_records_in_cell(0, 0, category="b")
        + make_records_in_cell(0, 0)
    )
    records += make_records_in_cell(
        0, 0, date_text="", category=None
    ) + make_records_in_cell(-1, 0)
    expected = [(_WEST, _SOUTH, 2016, 5, "BURGLARY"), (_WEST, _SOUTH, None, 1, None)]
    assert_same_rows(rows(run_job("grid_heatmap", records)), expected)


def test_hotspot_scores_adjust_for_smaller_neighbourhoods_at_grid_edge(run_job):
    result_df = run_job("hotspot_scores", make_records_in_cell(0, 0, 7))
    expected = [
        (_WEST + column, _SOUTH + row, 7 * (size == 4), 7, sqrt((4800 - size) / size))
        for column, row, size in ((0, 0, 4), (0, 1, 6), (1, 0, 6), (1, 1, 9))
    ]
    assert_same_rows(rows(result_df.filter("score > 0")), expected)
    assert result_df.filter("score < 0").count() == 4796


def test_nearest_station_breaks_ties_by_name(run_job):
    stations = {
        "B": point(0, 0),
        "A": point(0, 0),
        "C": point(1000, 0),
        "D": (None, 37.76),
    }
    districts = [
        dict(pddistrict=name, station_x=x, station_y=y)
        for name, (x, y) in stations.items()
    ]
    records = [
        make_record(**position_fields(30, 40)),
        make_record(**position_fields(0, -150)),
        make_record(pddistrict=None, **position_fields(900, 0)),
    ]
    expected = [("MISSION", "A", 2, 100.0, 150.0), (None, "C", 1, 100.0, 100.0)]
    assert_same_rows(
        rows(run_job("nearest_station_load", records, districts=districts)), expected
    )


def test_diagonally_adjacent_dense_cells_form_single_region(run_job):
    diagonal_records = [
        record
        for step in range(58)
        for record in make_records_in_cell(step, 57 - step, 2)
    ]
    result_df = run_job(
        "hotspot_regions",
        diagonal_records
        + make_records_in_cell(58, 0, 1)
        + make_records_in_cell(59, 0, 3),
    )
    regions_df = result_df.groupBy(
        "region_x", "region_y", "region_cells", "region_count"
    ).count()
    expected = [(_WEST, _SOUTH + 57, 58, 116, 58), (_WEST + 59, _SOUTH, 1, 3, 1)]
    assert_same_rows(rows(regions_df), expected)


def test_density_clusters_label_core_border_and_noise_points_along_line(run_job):
    x_offsets = [*range(0, 1100, 11)] * 2 + [1101]
    records = [
        make_record(
            category="LARCENY/THEFT",
            x=repr((x_offset - 1225000 + 0.5) / 10000),
            y="37.76005",
        )
        for x_offset in x_offsets
    ]
    role_counts_df = (
        run_job("density_clusters", records)
        .groupBy("role", "cluster_x", "cluster_y")
        .count()
    )
    expected = [("core", -1224989, 377600, 98), ("border", -1224989, 377600, 2)]
    assert_same_rows(rows(role_counts_df), [*expected, ("noise", None, None, 1)])


def test_transitively_linked_burglaries_form_single_series(run_job):
    days = [date(2015, 1, 1) + timedelta(7 * week) for week in range(150)]
    records = [
        make_record(**date_fields(day), **position_fields(199 * (week % 2), 0))
        for week, day in enumerate(days)
    ]
    records.append(make_record(**date_fields(days[-1] + timedelta(8))))
    expected = [(days[0], -122.44, 37.76, days[-1], 150, 2)]
    assert rows(run_job("linked_burglary_series", records)) == expected


def test_near_repeat_requires_event_in_previous_seven_days(run_job):
    events = [(1, 0), (1, 0), (1, 10), (8, 0), (9, 199), (10, 400), (18, 400)]
    records = [
        make_record(**date_fields(date(2016, 3, day)), **position_fields(east, 0))
        for day, east in events
    ]
    assert rows(run_job("near_repeat_share", records)) == [(2016, 3, 6, 2, 1, 1 / 3)]


def test_space_time_outbreaks_match_brute_force_scan(run_job):
    rng = random.Random(18)
    first_monday = date(1969, 12, 15)
    counts = np.zeros((80, 60, 9), int)
    for week in rng.choices([0, 1, 2, 4, 5, 8], k=300):
        counts[rng.randrange(9), 59 - rng.randrange(9), week] += 1
    counts[0, 59, 2] += 9
    counts[[40, 42], 30, 4] += 4
    records = [
        record
        for x, y, week in np.argwhere(counts).tolist()
        for record in make_records_in_cell(
            x,
            y,
            counts[x, y, week],
            **date_fields(first_monday + timedelta(7 * week + x % 7)),
        )
    ]

    total, best_by_week = counts.sum(), {}
    for radius, num_weeks, x, y in product(
        range(3), range(1, 5), range(45), range(27, 60)
    ):
        zone_counts = counts[
            max(x - radius, 0) : x + radius + 1, y - radius : y + radius + 1
        ]
        for week in (0, 1, 2, 4, 5, 8) if zone_counts.any() else ():
            window = slice(max(week + 1 - num_weeks, 0), week + 1)
            count = zone_counts[..., window].sum()
            expected_count = zone_counts.sum() * counts[..., window].sum() / total
            if count >= 5 and count > expected_count:
                outside_term = (total - count) * log(
                    (total - count) / (total - expected_count)
                )
                score = count * log(count / expected_count) + outside_term
                if score > best_by_week.get(week, [0])[-1]:
                    week_and_cell = (
                        first_monday + timedelta(7 * week),
                        _WEST + x,
                        _SOUTH + y,
                    )
                    best_by_week[week] = (
                        *week_and_cell,
                        radius,
                        num_weeks,
                        count,
                        expected_count,
                        score,
                    )
    assert_same_rows(
        rows(run_job("space_time_outbreaks", records)), best_by_week.values()
    )
