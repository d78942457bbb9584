"""Check patrol posts, beats and address clusters against brute-force reference computations."""

import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from blotter.functions.geo import CITY
from blotter.models import beats, posts, profiles
from blotter.plans import models as jobs
from blotter.plans.definitions import RECORDS
from tests.builders import position_fields, make_df, make_record
from tests.compare import run_duckdb_query

METRES_PER_DEGREE = np.array([88_000, 111_000])

# Edge cases for naive clustering and geometric median searches, as (east, north) offsets in metres.
LAYOUTS = {
    "one_position": [(13, 7)] * 3,
    "two_positions": [(0, 0)] * 50 + [(3000, 0)] * 50,
    "heavy_position": [(500, 500)] * 41 + [(37 * i, -11 * i) for i in range(40)],
    "nearly_heavy": [(500, 500)] * 39 + [(900 + i, 500 + i % 7) for i in range(40)],
    "one_street_corner": [(i % 7, i // 7) for i in range(49)],
    "two_crowds": [
        (side * 4000 + 25 * (i % 6), 25 * (i // 6))
        for side in (-1, 1)
        for i in range(36)
    ],
    "even_lattice": [
        (440 * x + 220, 444 * y + 222) for x in range(-16, 16) for y in range(-15, 15)
    ],
    "far_outlier": [(i % 30 / 100, i // 30 / 100) for i in range(900)] + [(6000, 6000)],
}


def extract_coordinates(records):
    return np.array([(float(row["x"]), float(row["y"])) for row in records])


def pairwise_distances(points, centres):
    return np.linalg.norm((points[:, None] - centres) * METRES_PER_DEGREE, axis=2)


def check_city_posts(result, points):
    result = result.collect()
    assert [row.post for row in result] == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    if not result:
        return
    centres = np.array([(row.post_x, row.post_y) for row in result])
    assert centres.tolist() == sorted(centres.tolist())
    distances = pairwise_distances(points, centres)
    for index, row in enumerate(result):
        in_cluster = distances.argmin(axis=1) == index
        assert row["count"] == in_cluster.sum() > 0
        assert row.mean_metres == pytest.approx(
            distances[in_cluster, index].mean(), abs=1e-6
        )
        assert (
            np.linalg.norm(
                (points[in_cluster].mean(axis=0) - centres[index]) * METRES_PER_DEGREE
            )
            <= 25
        )
    grid_centres = np.array(
        [(-122.504 + 0.032 * i, 37.715 + 0.03 * j) for i in range(5) for j in range(4)]
    )
    assert (distances.min(axis=1) ** 2).sum() <= (
        pairwise_distances(points, grid_centres).min(axis=1) ** 2
    ).sum()


def test_city_posts_are_independent_of_grid_resolution(spark):
    rng = random.Random(3)
    points = [(rng.uniform(-6000, 6000), rng.uniform(-6000, 6000)) for _ in range(3000)]
    records_df = make_df(
        spark, [make_record(**position_fields(*point)) for point in points]
    )
    coarse, fine = (
        posts.locate_city_posts(
            records_df, city=replace(CITY, cells_per_degree=cells)
        ).collect()
        for cells in (50, 5_000_000)
    )
    assert np.array(coarse) == pytest.approx(np.array(fine))


def find_min_mean_distance(points):
    """Return the minimum mean distance by nested ternary search, exact for a convex function."""
    unique_points, weights = np.unique(points, axis=0, return_counts=True)
    xs, ys = ((unique_points - unique_points[0]) * METRES_PER_DEGREE).T

    def ternary_search(cost, low, high):
        for _ in range(45):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    def minimise_over_y(x):
        return ternary_search(
            lambda y: np.hypot(xs - x, ys - y) @ weights / len(points),
            ys.min(),
            ys.max(),
        )

    return ternary_search(minimise_over_y, xs.min(), xs.max())


def check_district_posts(result, points_by_district):
    result = result.collect()
    assert sorted(row.pddistrict for row in result) == sorted(points_by_district)
    for row in result:
        points = np.array(points_by_district[row.pddistrict])
        mean_distance = pairwise_distances(
            points, np.array([[row.post_x, row.post_y]])
        ).mean()
        assert row["count"] == len(points)
        assert row.mean_metres == pytest.approx(mean_distance, rel=1e-9, abs=0)
        assert mean_distance <= 1.001 * find_min_mean_distance(points)


def test_city_posts(spark, data_dir):
    points = np.array(
        run_duckdb_query(data_dir, f"SELECT lon, lat FROM {RECORDS} WHERE placed")
    )
    check_city_posts(jobs.patrol_post_centres(spark, data_dir), points)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_city_posts_on_edge_case_layouts(spark, layout):
    records = [make_record(**position_fields(*point)) for point in LAYOUTS[layout]]
    check_city_posts(
        posts.locate_city_posts(make_df(spark, records)), extract_coordinates(records)
    )


def test_district_posts(spark, data_dir):
    query = f"""
        SELECT pddistrict, list([lon, lat]) FROM {RECORDS}
        WHERE placed AND pddistrict IS NOT NULL GROUP BY 1
    """
    check_district_posts(
        jobs.district_median_posts(spark, data_dir),
        dict(run_duckdb_query(data_dir, query)),
    )


def test_district_posts_on_edge_case_layouts(spark):
    rng = random.Random(2)
    layouts = dict(LAYOUTS)
    for i in range(40):
        points = [
            (rng.gauss(0, 900), rng.gauss(0, 900) * (i % 3)) for _ in range(2 + i % 5)
        ]
        layouts[f"random_{i}"] = rng.choices(points, k=30)
    by_district = {
        name: [
            make_record(pddistrict=name, **position_fields(*point)) for point in layout
        ]
        for name, layout in layouts.items()
    }
    records_df = make_df(
        spark, [row for district in by_district.values() for row in district]
    )
    expected = {
        name: extract_coordinates(district) for name, district in by_district.items()
    }
    check_district_posts(posts.locate_district_posts(records_df), expected)


def test_address_clusters(spark, data_dir):
    query = f"""
        SELECT address, list(hour) FROM {RECORDS}
        WHERE address IS NOT NULL AND hour IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
    """
    hourly_counts = {
        address: np.bincount(hours, minlength=24)
        for address, hours in run_duckdb_query(data_dir, query)
    }
    result = jobs.address_hour_profiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (address, counts.sum(), counts.argmax())
        for address, counts in hourly_counts.items()
    )
    if not result:
        return
    shares = np.array([hourly_counts[row.address] / row["count"] for row in result])

    def compute_squared_errors(labels):
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [
                shares[assignments == index].mean(axis=0)
                for index in range(len(clusters))
            ]
        )
        squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(assignments)), assignments
        ], squared_distances.min(axis=1)

    assigned_errors, nearest_errors = compute_squared_errors(
        [row.cluster for row in result]
    )
    assert {row.cluster for row in result} <= {1, 2, 3, 4}
    assert (
        assigned_errors.sum()
        <= compute_squared_errors([row.peak_hour // 6 for row in result])[0].sum()
    )
    assert (assigned_errors <= nearest_errors).mean() >= 0.95


def test_identical_profiles_share_a_cluster(spark):
    times_by_address = {
        "a": ["01:00", "02:00", "03:00"],
        "b": ["01:10", "02:10", "03:10"] * 2,
        "c": ["04:00"] * 3,
    }
    records = [
        make_record(address=address, time_text=time)
        for address, times in times_by_address.items()
        for time in times * 4
    ]
    clusters = {
        row.address: row.cluster
        for row in profiles.cluster_addresses(make_df(spark, records)).collect()
    }
    assert clusters["a"] == clusters["b"] != clusters["c"]


def is_connected(cells):
    unvisited = set(cells)
    queue = [unvisited.pop()]
    for x, y in queue:
        neighbours = unvisited & {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)}
        unvisited -= neighbours
        queue.extend(neighbours)
    return not unvisited


def get_lattice_points(plots):
    """Return the coordinates of the subcells (8 x 8 per grid cell) covered by the plots."""
    return [
        (8 * plot.cell_x + subcell // 8, 8 * plot.cell_y + subcell % 8)
        for plot in plots
        for subcell in (range(64) if plot.plot is None else [plot.plot])
    ]


def group_by_beat(beats_df):
    districts = defaultdict(lambda: defaultdict(list))
    for row in beats_df.collect():
        districts[row.pddistrict][row.beat].append(row)
    return districts


def test_beats_are_connected_and_account_for_all_records_and_officers(spark, data_dir):
    districts = group_by_beat(jobs.balanced_patrol_beats(spark, data_dir))
    officers = dict(
        run_duckdb_query(data_dir, "SELECT pddistrict, officers FROM districts")
    )
    cells = [
        cell
        for district in districts.values()
        for beat in district.values()
        for cell in beat
    ]
    subcells = get_lattice_points(cells)
    assert len(set(subcells)) == len(subcells) == (4800 * 64 if officers else 0)
    geolocated_count = run_duckdb_query(
        data_dir, f"SELECT count(*) FROM {RECORDS} WHERE placed"
    )[0][0]
    assert sum(cell["count"] + cell.desk_count for cell in cells) == geolocated_count
    for name, district in districts.items():
        assert sum(beat[0].beat_officers for beat in district.values()) == (
            officers[name] or 0
        )
        for beat in district.values():
            assert is_connected(get_lattice_points(beat))
            assert {cell.beat_count for cell in beat} == {
                sum(cell["count"] for cell in beat)
            }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beat_loads_are_within_ten_percent_of_district_mean(spark, sample_dir, scale):
    data_dir = str(Path(sample_dir).with_name(scale))
    for district in group_by_beat(jobs.balanced_patrol_beats(spark, data_dir)).values():
        loads = [beat[0].beat_count for beat in district.values()]
        assert loads == pytest.approx([np.mean(loads)] * len(loads), rel=0.1)


def test_reporting_desk_is_counted_separately_and_busy_cell_is_split(spark):
    busy_cell_records = [
        make_record(**position_fields(10 + 20 * (n % 8), 10 + 27 * (n // 8)))
        for n in range(64)
    ]
    records_df = make_df(
        spark,
        busy_cell_records * 5 + [make_record(**position_fields(3000, 3000))] * 900,
    )
    districts_df = make_df(
        spark, [{"pddistrict": "MISSION", "officers": 100}], "districts"
    )
    district = group_by_beat(beats.build_patrol_beats(records_df, districts_df))[
        "MISSION"
    ]
    first_plots = [beat[0] for beat in district.values()]
    assert [(plot.beat_count, plot.beat_officers) for plot in first_plots] == [
        (80, 25)
    ] * 4
    assert sorted(plot.beat_desk_count for plot in first_plots) == [0, 0, 0, 900]


def test_uniform_district_is_split_into_compact_equal_beats(spark):
    records_df = make_df(
        spark,
        [make_record(**position_fields(*point)) for point in LAYOUTS["even_lattice"]],
    )
    districts_df = make_df(
        spark, [{"pddistrict": "MISSION", "officers": 100}], "districts"
    )
    district = group_by_beat(beats.build_patrol_beats(records_df, districts_df))[
        "MISSION"
    ]
    staffing = [
        (beat[0].beat_count, beat[0].beat_officers) for beat in district.values()
    ]
    assert staffing == [(240, 25)] * 4
    for beat in district.values():
        width, height = (
            np.ptp([(cell.cell_x, cell.cell_y) for cell in beat], axis=0) + 1
        )
        assert len(beat) > 0.9 * width * height
        assert 0.5 < width / height < 2
