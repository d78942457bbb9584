"""Tests that every job with a reference SQL query returns the same result as that query."""

import re

import pytest

from blotter.operators.joins import BROADCAST_SETTING
from blotter.plans.catalog import JOBS, get_reference_sql
from tests.compare import assert_matches_sql, get_physical_plan
from tests.faults import fail_first_task_attempt

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, get_reference_sql(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "area_weekday_counts",
        "csv_line_audit",
        "linked_burglary_series",
        "merge_corrections",
        "near_repeat_share",
        "nearest_station_load",
        "refresh_monthly_counts",
        "stream_area_sliding_counts",
        "validate_incidents",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, configure, odd_dir, name
):
    configure(BROADCAST_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = JOBS[name](spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name", ["density_clusters", "merge_corrections", "validate_incidents"]
)
def test_job_matches_reference_sql_after_task_retries(
    spark, monkeypatch, odd_dir, odd_records, name
):
    job = JOBS[name]
    monkeypatch.setattr(
        f"{job.__module__}.read_incidents",
        lambda *_: fail_first_task_attempt(odd_records),
    )
    assert_matches_sql(job(spark, odd_dir), get_reference_sql(name), odd_dir)


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
