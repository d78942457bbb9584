"""Incrementally load CSV exports into a persistent table, ingesting each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.operators.typed import with_day
from blotter.schema import TEXT_COLUMNS
from blotter.sources.exports import read_exports
from blotter.sources.files import escape_glob_path
from blotter.sources.tables import MAX_FILE_AGE
from blotter.sources.versioned import VersionedTable


class ExportLoader:
    """Maintains a records table, a ledger of loaded files and a checkpoint in one directory.

    Spark's streaming file source discovers new files and assigns each to a micro-batch before
    anything is loaded. Both tables use the batch id as their commit version, so a batch replayed
    after a failure writes only what is missing. Files must be complete when they appear in the
    input directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._checkpoint = f"{path}/checkpoint"
        schema = ", ".join(f"{name} string" for name in (*TEXT_COLUMNS, "source_file"))
        self._records = VersionedTable(spark, f"{path}/records", schema)
        self._ledger = VersionedTable(
            spark, f"{path}/ledger", "source_file string, bytes bigint"
        )

    def load(self, input_dir: str, files_per_batch: int = 1000) -> None:
        """Recursively load all new files under ``input_dir``, blocking until done."""
        # Only paths and sizes are selected, so this stream never reads file contents.
        file_stream = (
            self._spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .load(input_dir)
            .selectExpr("_metadata.file_path AS source_file", "length AS bytes")
        )
        writer = file_stream.writeStream.foreachBatch(self._load_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=self._checkpoint).awaitTermination()

    def records(self) -> DataFrame:
        """Return all loaded records with their ``source_file``."""
        return self._records.read()

    def files(self) -> DataFrame:
        """Return the row count, valid-date count and date range per loaded file, even if empty."""
        file_stats = (
            with_day(self.records())
            .groupBy("source_file")
            .agg(
                count("*").alias("rows_loaded"),
                count("day").alias("dated_rows"),
                F.min("day").alias("first_date"),
                F.max("day").alias("last_date"),
            )
        )
        files = self._ledger.read().join(file_stats, "source_file", "left")
        return files.fillna(0, ["rows_loaded", "dated_rows"])

    def _load_batch(self, files: DataFrame, batch_id: int) -> None:
        # At most files_per_batch paths are collected to the driver.
        paths = [escape_glob_path(row.source_file) for row in files.collect()]
        if paths:
            self._records.append(
                read_exports(self._spark, paths, with_source=True), batch_id
            )
            self._ledger.append(files.coalesce(1), batch_id)
