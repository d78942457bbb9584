"""Validation writes rows to their output tables incrementally, so tasks need not buffer input."""

from pyspark.sql.functions import col

from blotter.maintenance.validation import ValidatedRecords, with_rejection_reasons
from blotter.schema import TABLE_SCHEMAS
from tests.builders import to_arrow_table, make_df, make_record
from tests.compare import assert_same_rows, get_physical_plan, rows


def test_writes_to_both_tables_before_input_is_exhausted(spark, tmp_path):
    [batch] = to_arrow_table(
        "incidents", [make_record(), make_record(time_text="UNK")] * 1000
    ).to_batches()
    max_batches = 200

    def yield_until_both_outputs_exist(_):
        for _ in range(max_batches):
            yield batch
            if len(list(tmp_path.rglob("verdict=*/*.parquet"))) == 2:
                return

    single_partition_df = spark.range(1, numPartitions=1)
    records_df = single_partition_df.mapInArrow(
        yield_until_both_outputs_exist, TABLE_SCHEMAS["incidents"]
    )
    tables = ValidatedRecords(spark, tmp_path / "t")
    tables.validate(
        records_df, make_df(spark, [{"pddistrict": "MISSION"}], "districts")
    )
    assert (
        0
        < tables.accepted().count()
        == tables.quarantined().count()
        < 1000 * max_batches
    )


def test_precomputed_location_check_skips_coordinate_parsing(spark):
    records_df = make_df(
        spark,
        [
            make_record(),
            make_record(x="0"),
            make_record(x=None),
            dict.fromkeys(make_record()),
        ]
        * 2,
    )
    districts_df = make_df(spark, [{"pddistrict": "MISSION"}], "districts")
    parsed_df = with_rejection_reasons(records_df, districts_df)
    precomputed_df = with_rejection_reasons(
        records_df, districts_df, placed=col("x") != "0"
    )
    assert "lon#" in get_physical_plan(parsed_df) and "lon#" not in get_physical_plan(
        precomputed_df
    )
    assert_same_rows(rows(precomputed_df), rows(parsed_df))
