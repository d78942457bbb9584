"""Tests for CSV exports, temporary views, pandas conversion and versioned tables.

The malformed lines are synthetic test data.
"""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from blotter.schema import TEXT_COLUMNS
from blotter.sources.exports import read_exports
from blotter.sources.local import ResultTooLargeError, collect_to_pandas
from blotter.sources.versioned import VersionedTable
from blotter.sources.views import register_view, run_sql
from blotter.workspace import checkpoint
from tests.builders import make_df, make_record
from tests.compare import assert_same_rows, rows


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("IncidntNum,Category,X\n007,ARSON,1.50\n")
    (tmp_path / "b 100%.csv").write_text(
        '\n  \nx,Extra,"CATEGORY",category\r\n2,e, FRAUD ,later\r\n'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\ufeffCategory\nCAFÉ\nCategory\n".encode())
    )
    (tmp_path / "d.csv").write_text("IncidntNum,Category\n")
    exports_df = read_exports(spark, str(tmp_path))
    assert exports_df.dtypes == [(name, "string") for name in TEXT_COLUMNS]
    assert_same_rows(
        rows(exports_df.select("incidntnum", "category", "x")),
        [
            ("007", "ARSON", "1.50"),
            (None, " FRAUD ", "2"),
            (None, "CAFÉ", None),
            (None, "Category", None),
        ],
    )


def test_quoted_and_ragged_lines_match_csv_module(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    rng = random.Random(1)
    lines = []
    for line_number in range(3000):
        fields = [
            "".join(rng.choices('a", \\#\té', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append(f"{line_number}," + buffer.getvalue()[: rng.randrange(30)])
    (tmp_path / "a.csv").write_text(
        "\n".join(["IncidntNum,Category,Descript,X", *lines])
    )

    exports_df = read_exports(spark, str(tmp_path)).select(
        "incidntnum", "category", "descript", "x"
    )
    padded_rows = ((next(csv.reader([line])) + [""] * 3)[:4] for line in lines)
    assert_same_rows(
        rows(exports_df),
        [[field or None for field in fields] for fields in padded_rows],
    )
    assert exports_df.rdd.getNumPartitions() > 5


def test_ignores_file_added_after_headers_are_read(spark, monkeypatch, tmp_path):
    def checkpoint_then_add_file(headers_df):
        checkpointed_df = checkpoint(headers_df)
        (tmp_path / "late.csv").write_text("Category\nFRAUD\n")
        return checkpointed_df

    (tmp_path / "early.csv").write_text("Category\nARSON\n")
    monkeypatch.setattr("blotter.sources.exports.checkpoint", checkpoint_then_add_file)
    assert rows(read_exports(spark, str(tmp_path)).select("category")) == [("ARSON",)]


def test_preserves_special_characters_and_tab_only_lines(spark, tmp_path):
    lines = [
        "Category,X",
        "\t",
        'a\uffffb,"c,""\uffff"',
        "\0lead,1",
        "\ufeffmark,",
        "Category,X",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text("\t\nCategory\nARSON\n")
    expected = [
        ("\t", None),
        ("a\uffffb", 'c,"\uffff'),
        ("\0lead", "1"),
        ("\ufeffmark", None),
    ]
    expected += [("Category", "X"), (None, None), (None, None)]
    assert_same_rows(
        rows(read_exports(spark, str(tmp_path)).select("category", "x")), expected
    )


def test_finds_header_beyond_first_split(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    (tmp_path / "a.csv").write_text(" \n" * 2000 + "Category\n" + "ARSON\n" * 400)
    (tmp_path / "b.csv").write_text("\n\n")
    assert (
        rows(read_exports(spark, str(tmp_path)).select("category"))
        == [("ARSON",)] * 400
    )


def test_supports_custom_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Category\nCAFÉ\n", encoding="latin-1")
    assert (
        read_exports(spark, str(tmp_path), encoding="ISO-8859-1").first().category
        == "CAFÉ"
    )


def test_supports_custom_csv_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Descript;Category\n"say \\"hi; ok";ARSON\n')
    exports_df = read_exports(spark, str(tmp_path), sep=";", escape="\\")
    assert rows(exports_df.select("category", "descript")) == [("ARSON", 'say "hi; ok')]


def test_register_view_replaces_existing_view(spark):
    register_view(make_df(spark, [make_record()]), "replaced")
    register_view(make_df(spark, [make_record()] * 2), "replaced")
    assert spark.table("replaced").count() == 2
    assert spark.table("replaced").columns == list(TEXT_COLUMNS)


def test_parameter_binding_prevents_sql_injection(spark):
    injection_payload = "x' OR '1'='1"
    records_df = make_df(
        spark, [make_record(), make_record(category=injection_payload)]
    )
    statement = """
        WITH chosen AS (SELECT category FROM incident_records WHERE category = :wanted)
        SELECT category, count(*) FROM chosen GROUP BY 1 HAVING count(*) > 0 ORDER BY 2 DESC
    """
    assert rows(run_sql(records_df, statement, {"wanted": injection_payload})) == [
        (injection_payload, 1)
    ]


def test_collect_to_pandas_preserves_nulls_empty_strings_and_large_integers(spark):
    counts_df = spark.createDataFrame(
        [(None, 2**60 + 1), ("", None)], "label string, count bigint"
    )
    pandas_df = collect_to_pandas(counts_df)
    assert pandas_df.isna().to_numpy().tolist() == [[True, False], [False, True]]
    assert (pandas_df["label"][1], pandas_df["count"][0]) == ("", 2**60 + 1)


def test_collect_to_pandas_raises_above_max_rows_instead_of_truncating(spark):
    assert len(collect_to_pandas(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ResultTooLargeError):
        collect_to_pandas(spark.range(4), max_rows=3)


def ids(table, **options):
    return sorted(row.id for row in table.read(**options).collect())


def test_read_returns_latest_overwrite_plus_later_appends(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "t")
    table.append(spark.range(1))
    table.replace(table.read().select((col("id") + 10).alias("id")))
    table.append(spark.range(20, 21))
    assert (ids(table), ids(table, as_of=0), table.version()) == ([10, 20], [0], 2)
    assert len(table.superseded()) == 1


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "t")
    assert [table.append(spark.range(2), version=4) for _ in range(2)] == [True, False]
    assert ids(table) == [0, 1]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "t")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id")
        )
    assert ids(table) == [0, 1]


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    assert ids(VersionedTable(spark, tmp_path / "t", "id bigint")) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "t").read()
