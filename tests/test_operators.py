"""Tests for the reusable operators, checked against brute-force results on small inputs."""

import random
from collections import Counter
from datetime import date
from math import ceil, hypot, sqrt
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, rand, repeat

from blotter.analyses.repeats import linked_series, near_repeat_share
from blotter.operators.components import find_connected_components, with_component
from blotter.operators.custom import count_by_functions, with_custom_column
from blotter.operators.grid import join_nearest
from blotter.operators.joins import BROADCAST_SETTING, broadcast_if_small
from blotter.operators.proximity import ProximityWindow, summarise_boxes
from blotter.operators.ranking import union_with_positions
from blotter.operators.sampling import stratified_sample
from blotter.operators.series import apportion, fill_gaps
from blotter.plans import estimates
from blotter.sources.tables import read_incidents
from blotter.workspace import get_shared_folder
from tests.builders import position_fields, make_df, make_record
from tests.compare import assert_same_rows, get_physical_plan, rows


def test_fill_gaps_fills_leading_interior_and_trailing_dates(spark):
    days = [
        date(2016, 2, 27),
        date(2016, 2, 28),
        date(2016, 2, 29),
        date(2016, 3, 1),
        date(2016, 3, 2),
    ]
    counts_df = spark.createDataFrame(
        [(None, days[1], 3, "a"), (None, days[3], 4, "b")],
        "key string, day date, count long, note string",
    )
    filled_df = fill_gaps(counts_df, ["key"], "day", days[0], days[-1])
    assert_same_rows(
        rows(filled_df),
        zip([None] * 5, days, [0, 3, 0, 4, 0], [None, "a", None, "b", None]),
    )


def test_apportion_is_exact_when_products_exceed_64_bits(spark):
    large_count = 2**61
    input_rows = [
        ("g", 2_000_000_000, slot, count)
        for slot, count in enumerate([large_count, large_count + 1, 0, large_count])
    ]
    counts_df = spark.createDataFrame(
        input_rows, "key string, total int, slot int, count long"
    )
    shares_df = apportion(counts_df, ["key"], "total", "slot", "share").orderBy("slot")
    assert [row.share for row in shares_df.collect()] == [
        666_666_667,
        666_666_667,
        0,
        666_666_666,
    ]


def test_section_positions_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values_df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "id * 7 % 3000 AS value"
    )
    sections = {
        "rising": values_df.orderBy("value"),
        "falling": values_df.orderBy(desc("value")),
        "first": values_df.orderBy("value").limit(2),
        "none": values_df.filter("value < 0").orderBy("value"),
    }
    expected = {
        "rising": range(3000),
        "falling": range(2999, -1, -1),
        "first": range(2),
    }
    result_df = union_with_positions(sections, "section")
    assert result_df.columns == ["section", "position", "value"]
    assert_same_rows(
        rows(result_df),
        [
            (name, *row)
            for name, values in expected.items()
            for row in enumerate(values, 1)
        ],
    )
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_broadcast_if_small_respects_size_threshold(spark, configure):
    configure(BROADCAST_SETTING, "10000")

    def get_join_plan(text_length):
        right_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return get_physical_plan(
            spark.range(100).join(broadcast_if_small(right_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(10_000)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_custom_column_return_type_defaults_to_string(spark):
    words_df = spark.createDataFrame([("ab",), ("cd",), (None,)], "word string")
    result_df = with_custom_column(
        words_df, "size", lambda word: word and len(word), "word"
    )
    assert_same_rows(rows(result_df), [("ab", "2"), ("cd", "2"), (None, None)])
    counts_df = count_by_functions(
        words_df, {"word": (lambda word: len(word or ""), "word", "int")}
    )
    assert_same_rows(rows(counts_df), [(2, 2), (0, 1)])


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["shuffled", "broadcast"])
def test_connected_components_of_chain_star_and_random_graphs(spark, configure, limit):
    configure(BROADCAST_SETTING, limit)
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(299, node) for node in range(200, 300)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    components = {node: frozenset([node]) for node in range(500)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(edges * 2, "a long, b long")
    result_df = with_component(spark.range(500).toDF("node"), edges_df)
    assert dict(rows(result_df)) == {
        node: min(members) for node, members in components.items()
    }


def test_long_chain_forms_single_component(spark):
    result_df = find_connected_components(
        spark.range(30_000).selectExpr("id", "id + 1")
    )
    assert rows(result_df.groupBy("component").count()) == [(0, 30_001)]


def test_proximity_search_finds_all_matches_when_dense_boxes_are_split(spark):
    rng = random.Random(5)
    points = [
        (rng.uniform(0, 900), rng.uniform(0, 200), rng.randrange(4)) for _ in range(300)
    ]
    events = [(t, -122.44 + x / 88_000, 37.76 + y / 111_000) for x, y, t in points]
    expected = {
        event
        for event, (x, y, t) in zip(events, points)
        if any(
            1 <= t - t2 <= 2 and hypot(x - x2, y - y2) <= 60 for x2, y2, t2 in points
        )
    }
    window = ProximityWindow(60, -2, -1)
    events_df = window.with_box(
        spark.createDataFrame(events, "t int, lon double, lat double"), 1
    )
    boxes_df = summarise_boxes(events_df)
    result_df = window.search(
        window.candidate_pairs(boxes_df, boxes_df), events_df, leaf_events=1
    )
    assert {tuple(row.event) for row in result_df.collect()} == expected


def test_dense_parallel_streets_near_distance_threshold(spark):
    along_offsets = np.arange(1500) * 0.1
    across_offsets = 206 - 6.5 * (np.arange(1500) == 700)
    earlier_points = np.column_stack(
        [along_offsets + across_offsets, along_offsets - across_offsets]
    ) / sqrt(2)
    later_points = np.column_stack([along_offsets, along_offsets]) / sqrt(2)
    expected = (
        (np.linalg.norm(later_points[:, None] - earlier_points, axis=2) <= 200)
        .any(axis=1)
        .sum()
    )
    points_by_date = {
        "03/04/2016": earlier_points.tolist(),
        "03/05/2016": later_points.tolist(),
    }
    records_df = make_df(
        spark,
        [
            make_record(date_text=d, **position_fields(*p))
            for d in points_by_date
            for p in points_by_date[d]
        ],
    )
    assert 0 < expected < 1500
    assert rows(near_repeat_share(records_df).select("events", "near_repeats")) == [
        (3000, expected)
    ]
    assert rows(linked_series(records_df).select("events")) == [(3000,)]
    assert rows(linked_series(records_df, metres=199).select("events")) == [
        (1500,),
        (1500,),
    ]


def test_join_nearest_matches_brute_force(spark):
    rng = random.Random(9)

    def make_random_position(margin):
        return rng.uniform(-122.52 - margin, -122.36), rng.uniform(
            37.70, 37.82 + margin
        )

    sites = [(site, *make_random_position(0.1)) for site in range(400)]
    points = [make_random_position(0) for _ in range(1500)]
    expected = []
    for x, y in points:
        metres, site = min(
            (hypot((x - sx) * 88_000, (y - sy) * 111_000), s) for s, sx, sy in sites
        )
        expected.append((x, y, site, metres))
    result_df = join_nearest(
        spark.createDataFrame(points, "lon double, lat double"),
        spark.createDataFrame(sites, "site int, site_x double, site_y double"),
    )
    assert_same_rows(rows(result_df), expected)


def test_stratified_sample_has_exact_size_per_stratum(spark, data_dir):
    population = read_incidents(spark, data_dir).collect()
    sample = estimates.stratified_sample(spark, data_dir).collect()
    stratum_sizes = Counter((row.pddistrict, row.category) for row in population)
    assert Counter(sample) <= Counter(population)
    assert Counter((row.pddistrict, row.category) for row in sample) == {
        stratum: ceil(size / 100) for stratum, size in stratum_sizes.items()
    }

    deviation_by_year = Counter((row.date_text or "")[6:10] for row in sample)
    for row in population:
        size = stratum_sizes[row.pddistrict, row.category]
        deviation_by_year[(row.date_text or "")[6:10]] -= ceil(size / 100) / size
    assert all(
        abs(deviation) <= 3 * sqrt(len(sample))
        for deviation in deviation_by_year.values()
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(odd_records):
    def collect_sample(df, seed):
        return Counter(stratified_sample(df, ["category"], 10, seed).collect())

    reordered_df = odd_records.orderBy(rand(1)).repartition(7)
    assert (
        collect_sample(odd_records, 1)
        == collect_sample(reordered_df, 1)
        != collect_sample(odd_records, 2)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    records_df = spark.range(30_000).selectExpr(
        "'all' AS stratum", "if(id < 10000, -1, id) AS value"
    )
    sample_df = stratified_sample(
        records_df, ["stratum"], one_in=10, copies_per_task=300
    )
    value_counts = Counter(row.value for row in sample_df.collect())
    assert value_counts.total() == 3000
    assert 900 < value_counts[-1] < 1100


def test_sample_is_unchanged_when_prefilter_threshold_is_too_low(odd_records):
    no_margin_df, with_margin_df = (
        stratified_sample(odd_records, ["category"], margin=m) for m in (0, 25)
    )
    assert Counter(no_margin_df.collect()) == Counter(with_margin_df.collect())
