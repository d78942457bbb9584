"""Single-pass approximate aggregation jobs with stated error bounds, and a manual review sample."""

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import estimates
from blotter.operators import sampling
from blotter.sources.tables import read_incidents, read_table
from blotter.sources.versioned import VersionedTable
from blotter.workspace import new_scratch_folder


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident and address counts per district and year."""
    return estimates.distinct_incidents(read_incidents(spark, data_dir))


def approx_rolling_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per category over the trailing year from stored sketches."""
    sketch_table = VersionedTable(spark, new_scratch_folder(spark, "address-summaries"))
    sketch_table.replace(
        estimates.monthly_address_sketches(read_incidents(spark, data_dir))
    )
    return estimates.rolling_addresses(sketch_table.read())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that account for at least 0.5% of all records."""
    return estimates.frequent_addresses(read_incidents(spark, data_dir))


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay quantiles per category to gauge how incomplete recent counts are."""
    return estimates.reporting_delay_quantiles(
        read_table(spark, data_dir, "incident_feed")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% stratified sample that covers every district and category."""
    return sampling.stratified_sample(
        read_incidents(spark, data_dir), ["pddistrict", "category"]
    )
