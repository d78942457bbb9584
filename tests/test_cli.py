"""End-to-end tests for every CLI command."""

import pytest

from blotter.analyses import statements
from blotter.cli import main
from blotter.plans.catalog import JOBS, get_reference_sql
from tests.compare import assert_matches_sql, assert_same_rows, in_any_order, rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(
        "Category,Date,RecordId\nARSON ,12/15/2017,7\nFRAUD,\nFRAUD,\n"
    )
    return str(exports_dir)


def test_jobs_lists_every_job(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_writes_full_result(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    main(["run", "street_counts", "--data", odd_dir, "--out", out_dir])
    assert_matches_sql(
        spark.read.parquet(out_dir), get_reference_sql("street_counts"), odd_dir
    )


def test_report_writes_sorted_output_for_each_analysis(exports, tmp_path):
    out_dir = tmp_path / "out"
    main(["report", "--exports", exports, "--out", str(out_dir)])
    assert len(list(out_dir.iterdir())) == 16
    (category_csv,) = out_dir.glob("category_counts/*.csv")
    assert category_csv.read_text() == "category,count\nFRAUD,2\nARSON ,1\n"


def test_convert_writes_tables_readable_by_jobs(spark, exports, tmp_path):
    data_dir = str(tmp_path / "tables")
    main(["convert", "--exports", exports, "--data", data_dir])
    result_df = JOBS["within_top_groups"](spark, data_dir).select(
        "category", "record_id"
    )
    assert_same_rows(rows(result_df), [("ARSON ", 7), ("FRAUD", None), ("FRAUD", None)])


def test_sql_binds_parameters(odd_dir, capsys):
    statement = (
        "SELECT DISTINCT lower(category) FROM incident_records WHERE category = :name"
    )
    main(["sql", statement, "--data", odd_dir, "--param", "name", "O'HARA"])
    assert "o'hara" in capsys.readouterr().out


def test_run_and_sql_accept_same_parameters(spark, odd_dir, tmp_path):
    area_args = "--box -122.5 -122.4 37.7 37.8 --weekday Friday"
    args_by_job = {
        "weekday_area_by_date": area_args,
        "monthly_counts": "--years 2014 2016",
    }
    args_by_job["date_hourly_counts"] = "--dates 03/04/2016 12/15/2017"
    for name, args in args_by_job.items():
        results = []
        for command in (["run", name], ["sql", getattr(statements, name.upper())]):
            out_dir = str(tmp_path / name / command[0])
            main([*command, "--data", odd_dir, "--out", out_dir, *args.split()])
            results.append(in_any_order(rows(spark.read.parquet(out_dir))))
        assert (
            []
            != results[0]
            == results[1]
            != in_any_order(rows(JOBS[name](spark, odd_dir)))
        )


def test_report_accepts_parameters(exports, tmp_path):
    out_dir = tmp_path / "out"
    main(
        ["report", "--exports", exports, "--out", str(out_dir), "--category", "ARSON "]
    )
    (monthly_csv,) = out_dir.glob("monthly_category_counts/*.csv")
    assert monthly_csv.read_text() == "year,month,count\n2017,12,1\n"


def test_run_rejects_unused_parameter(odd_dir):
    with pytest.raises(SystemExit, match="years"):
        main(["run", "street_counts", "--data", odd_dir, "--years", "2016"])


def test_load_reports_loaded_files(exports, tmp_path, capsys):
    main(["load", "--exports", exports, "--table", str(tmp_path / "table")])
    assert "2017-12-15" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["validate", "publish", "merge", "refresh", "stream area_sliding_counts"]
)
def test_persistent_table_is_written_to_requested_path(odd_dir, tmp_path, command):
    main([*command.split(), "--data", odd_dir, "--table", str(tmp_path / "table")])
    assert list(tmp_path.glob("table/**/_commits/0*"))
