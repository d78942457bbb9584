"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from blotter.analyses import estimates
from blotter.plans import definitions as sql
from blotter.plans import estimates as jobs
from blotter.sources.tables import read_incidents
from tests.builders import make_df, make_record
from tests.compare import assert_same_rows, run_duckdb_query, rows


def about(exact):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def test_approx_distinct_incidents_within_tolerance(spark, data_dir):
    query = f"""
        SELECT pddistrict, year, count(*), count(DISTINCT incidntnum), count(DISTINCT address)
        FROM {sql.RECORDS} GROUP BY 1, 2
    """
    expected = {
        row[:2]: (row[2], *map(about, row[3:]))
        for row in run_duckdb_query(data_dir, query)
    }
    actual = rows(jobs.approx_distinct_incidents(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    records_df = read_incidents(spark, sample_dir)
    baseline_df = estimates.distinct_incidents(records_df).drop("count")
    duplicated_df = estimates.distinct_incidents(
        records_df.union(records_df).repartition(7)
    ).drop("count")
    assert_same_rows(rows(duplicated_df), rows(baseline_df))


def test_approx_rolling_addresses_within_tolerance(spark, data_dir):
    query = f"""
        SELECT category, year, month, count(covered), count(DISTINCT covered)
        FROM (
            SELECT category, m.*,
                if((m.year - r.year) * 12 + m.month - r.month BETWEEN 0 AND 11, address, NULL)
                    AS covered
            FROM {sql.RECORDS} r, {sql.MONTHS} m
            WHERE address IS NOT NULL AND r.year BETWEEN 2014 AND 2018
        ) GROUP BY 1, 2, 3
    """
    expected = {
        row[:3]: (row[3], about(row[4])) for row in run_duckdb_query(data_dir, query)
    }
    actual = rows(jobs.approx_rolling_addresses(spark, data_dir))
    assert {row[:3]: row[3:] for row in actual} == expected


def test_monthly_sketches_merge_over_month_range(spark):
    date_address_pairs = [
        ("11/30/2015", "A"),
        ("12/01/2015", "B"),
        ("01/31/2016", "B"),
        ("01/31/2016", ""),
        ("02/01/2016", "C"),
    ]
    records_df = make_df(
        spark,
        [
            make_record(date_text=day, address=address)
            for day, address in date_address_pairs
        ],
    )
    sketches_df = estimates.monthly_address_sketches(records_df)
    result_df = estimates.approx_addresses_between(sketches_df, (2015, 12), (2016, 1))
    assert rows(result_df) == [("BURGLARY", 3, 2)]


def test_approx_frequent_addresses_within_tolerance(spark, data_dir):
    exact_counts = dict(
        run_duckdb_query(
            data_dir,
            "SELECT address, count(*) FROM incidents WHERE address NOTNULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    approx_counts = dict(rows(jobs.approx_frequent_addresses(spark, data_dir)))
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    for address, estimate in approx_counts.items():
        assert exact_counts[address] >= 0.004 * total
        assert abs(estimate - exact_counts[address]) <= 0.001 * total


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "if(id % 200 = 0, 'often', if(id % 260 = 1, 'less', string(id)))"
    records_df = spark.range(400_000).selectExpr(f"{address_expr} AS address")
    assert rows(estimates.frequent_addresses(records_df)) == [
        ("often", pytest.approx(2000, abs=400))
    ]


def test_reporting_delay_quantiles_within_rank_error(spark, data_dir):
    query = f"""
        SELECT category, list_sort(list(date_diff('microsecond', day + clock, sent_at)))
        FROM {sql.NEW_REPORTS} WHERE day + clock IS NOT NULL GROUP BY 1
    """
    delays = dict(run_duckdb_query(data_dir, query))
    actual = rows(jobs.approx_reporting_delay(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(value) for key, value in delays.items()
    }
    for category, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, hours in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(delays[category], hours * 3.6e9 - 50)
            upper_rank = bisect_right(delays[category], hours * 3.6e9 + 50)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count - 0.005 <= probability <= upper_rank / count + 0.005
            )
