"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import TABLE_SCHEMAS

# By default, Spark's file source skips files over a week older than the newest, missing backfills.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incident records."""
    return read_table(spark, data_dir, "incidents")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that processes each file once, as it arrives."""
    # The file source rejects a path to a single file but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
