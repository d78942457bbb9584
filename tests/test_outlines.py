"""Tests that polygon operators prune edges per point and still match a full scan of all edges."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from blotter.analyses.places import boundary_audit
from blotter.operators.outlines import (
    extract_polygon_edges,
    with_border_distance,
    with_containing_polygon,
)
from tests.builders import position_fields, make_df, make_record
from tests.compare import assert_same_rows, get_physical_plan, rows


def make_jagged_ring(
    x: float, y: float, radius: float, num_vertices: int
) -> list[tuple[float, float]]:
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    radii = radius * np.random.default_rng(num_vertices).uniform(0.8, 1, num_vertices)
    return list(
        zip(
            (x + radii * np.cos(angles)).tolist(), (y + radii * np.sin(angles)).tolist()
        )
    )


def make_outlines_df(spark, rings):
    outlines = [{"pddistrict": name, "vertices": ring} for name, ring in rings.items()]
    return make_df(spark, outlines, "district_outlines")


def holds(ring, x, y):
    edges = (
        sorted(edge, key=lambda vertex: vertex[1])
        for edge in zip(ring, ring[1:] + ring[:1])
    )
    edges_spanning_y = ((*low, *high) for low, high in edges if low[1] <= y < high[1])
    return (
        sum(
            x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for x1, y1, x2, y2 in edges_spanning_y
        )
        % 2
    )


def distance_to_ring(ring, x, y):
    edge_starts = (np.array(ring) - (x, y)) * (88_000, 111_000)
    edge_vectors = np.roll(edge_starts, -1, axis=0) - edge_starts
    projections = -(edge_starts * edge_vectors).sum(axis=1) / np.maximum(
        (edge_vectors**2).sum(axis=1), 1e-30
    )
    return float(
        np.hypot(
            *(edge_starts + projections.clip(0, 1)[:, None] * edge_vectors).T
        ).min()
    )


def test_containing_polygon_and_border_distance_match_brute_force(spark):
    # BOX lies on tile boundaries and has a duplicate vertex. WEDGE extends beyond the city bounds.
    box = [
        (-122.5, 37.73),
        (-122.5, 37.73),
        (-122.44, 37.73),
        (-122.44, 37.76),
        (-122.5, 37.76),
    ]
    rings = {
        "BOX": box,
        "ISLET": make_jagged_ring(-122.5006, 37.8004, 0.0002, 9),
        "STAR": make_jagged_ring(-122.44, 37.76, 0.03, 120),
        "WEDGE": [(-122.43, 37.775), (-122.3, 37.775), (-122.3, 38.5)],
    }
    rng = np.random.default_rng(0)
    points = rng.uniform((-122.54, 37.68), (-122.34, 37.84), (1500, 2)).tolist()
    points += [
        (-122.52 + 0.005 * i, 37.7 + 0.015 * j) for i in range(33) for j in range(9)
    ]
    points += [vertex for ring in rings.values() for vertex in ring] + [
        (-122.5006, 37.8004)
    ] * 2
    expected = [("STAR", None, None, None, None)]
    for x, y in points:
        containing_polygon = min(
            (name for name, ring in rings.items() if holds(ring, x, y)), default=None
        )
        expected += [
            (name, x, y, containing_polygon, distance_to_ring(ring, x, y))
            for name, ring in rings.items()
        ]
        expected += [
            (name, x, y, containing_polygon, None)
            for name in (None, "UNDRAWN", "UNKNOWN")
        ]

    points_df = spark.createDataFrame(
        [r[:3] for r in expected], "own string, lon double, lat double"
    )
    edges_df = extract_polygon_edges(
        make_outlines_df(spark, {**rings, "UNDRAWN": None}).toDF("name", "vertices")
    )
    result_df = with_border_distance(
        with_containing_polygon(points_df, edges_df), edges_df, "own"
    )
    assert_same_rows(rows(result_df), expected)


def test_boundary_audit_prunes_edges_and_avoids_shuffle(spark, monkeypatch):
    # Replace array_min with size so each record reports its number of candidate edge distances.
    monkeypatch.setattr(F, "array_min", size)
    outlines_df = make_outlines_df(
        spark, {"MISSION": make_jagged_ring(-122.44, 37.76, 0.03, 400)}
    )
    records_df = make_df(
        spark,
        [
            make_record(**position_fields(east, 3400))
            for east in range(-6000, 6000, 500)
        ],
    )
    audit_df = boundary_audit(records_df, outlines_df)
    edge_counts = [count for (count,) in rows(audit_df.select("border_metres"))]
    assert len(edge_counts) == 24 and 0 < min(edge_counts) and max(edge_counts) < 40
    assert "hashpartitioning" not in get_physical_plan(audit_df)
