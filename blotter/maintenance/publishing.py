"""Publish typed records partitioned by year and month, so analyses read only their period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from blotter.operators.typed import with_date_columns, with_time_columns
from blotter.sources.versioned import VersionedTable

_PARTITION_COLUMNS = ("year", "month")

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MonthlyTable:
    """Raw and typed columns, partitioned by year and month. Undated rows form a null partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def publish(self, records: DataFrame) -> None:
        """Atomically overwrite the month partitions in ``records``, leaving others unchanged."""
        self._write(with_time_columns(with_date_columns(records)))

    def publish_month(
        self, records: DataFrame, year: int | None, month: int | None
    ) -> None:
        """Overwrite one month's partition with its rows from ``records``, even if there are none.

        Pass ``None`` for both ``year`` and ``month`` to overwrite the null partition.
        """
        in_month = col("year").eqNullSafe(year) & col("month").eqNullSafe(month)
        partition_path = (
            f"year={year or _NULL_PARTITION}/month={month or _NULL_PARTITION}"
        )
        self._write(
            with_time_columns(with_date_columns(records)).filter(in_month),
            partition_path,
        )

    def read(self) -> DataFrame:
        """Return the published records. Filters on ``year`` and ``month`` prune partitions."""
        return self._table.read_newest_partitions()

    def superseded(self) -> list[str]:
        """Return the paths of overwritten partitions, for use by a retention policy."""
        return self._table.superseded()

    def summary(self) -> DataFrame:
        """Return the row count, valid-time count and date range per published month."""
        return (
            self.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                count("*").alias("count"),
                count("hour").alias("timed_rows"),
                F.min("incidentdate").alias("first_date"),
                F.max("incidentdate").alias("last_date"),
            )
        )

    def _write(self, df: DataFrame, *forced_partitions: str) -> None:
        # Rebalancing writes one file per small month and splits large months across tasks.
        self._table.replace_partitions(
            df.hint("rebalance", *_PARTITION_COLUMNS),
            _PARTITION_COLUMNS,
            forced_partitions,
        )
