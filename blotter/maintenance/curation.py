"""Build one analysis-ready table from the published records, their change feed and CSV exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from blotter.analyses.addresses import most_common_positions
from blotter.functions.geo import CITY, City
from blotter.functions.temporal import parse_hour
from blotter.maintenance.corrections import apply_change_feed, with_null_change_metadata
from blotter.maintenance.repair import repair
from blotter.maintenance.validation import VALID_STATUS, with_rejection_reasons
from blotter.operators.changes import NOT_DELETED
from blotter.operators.copies import split_duplicate_candidates
from blotter.operators.joins import broadcast_if_small
from blotter.operators.typed import with_date_columns, with_coordinates
from blotter.schema import RECORD_COLUMNS
from blotter.sources.exports import read_exports
from blotter.sources.versioned import VersionedTable
from blotter.workspace import checkpoint, default_settings, materialize

_PARTITION_COLUMNS = ("verdict", "year", "month")
_DEDUP_KEYS = (*RECORD_COLUMNS, "source")
_DERIVED_COLUMNS = ("placed", "incidentdate", "month", "year")

# Rows are staged in chunks (the `lot` column) of up to about a million. A month needs at least
# _LEAST_FILE_ROWS rows in a chunk to justify its own output file.
_LOT_BITS, _LEAST_FILE_ROWS = 20, 5000
_RUN_KEY_EXPR = "lot * 1000000 + coalesce(year * 100 + month, 0)"

# Each write task sorts its rows by month, so keep tasks small enough to avoid spilling.
_ROWS_PER_TASK = 600_000


class CuratedRecords:
    """A published table partitioned by year and month, a quarantine table, and their row counts.

    All three are written in one commit, so they are always consistent. An interrupted run leaves
    the last completed run in place, and rerunning on the same input produces the same content.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def curate(
        self,
        records: DataFrame,
        feed: DataFrame,
        districts: DataFrame,
        exports_path: str,
        city: City = CITY,
    ) -> None:
        """Merge the feed, add the CSV files at ``exports_path``, then clean, validate and publish.

        Rows are repaired first so that duplicates match regardless of formatting, then deduplicated
        on all record columns and ``source``. Rows without a position in the city are imputed with
        the most common position for their address. Rows that still fail validation are quarantined.

        Full rows are shuffled only if they are duplicate candidates, lack a valid position, or have
        too few rows from the same month in their chunk.
        """
        spark = self._table.spark
        merged = apply_change_feed(with_null_change_metadata(records), feed).filter(
            NOT_DELETED
        )
        source_expr = "nvl2(message_id, 'feed', 'incidents') AS source"
        merged = merged.selectExpr(*RECORD_COLUMNS, source_expr)
        exported = read_exports(spark, exports_path).withColumn(
            "source", lit("exports")
        )
        staged = _stage_repaired_rows(
            merged.unionByName(exported, allowMissingColumns=True), city
        )

        run_counts, position_counts = _count_runs_and_positions(staged)
        passthrough, to_shuffle = _split_by_shuffle_need(staged, run_counts)
        agg_exprs = F.sum("received").alias("received"), F.sum("repaired").alias(
            "repaired"
        )
        deduped = materialize(
            to_shuffle.groupBy(*_DEDUP_KEYS, *_DERIVED_COLUMNS).agg(*agg_exprs), "aside"
        )
        passthrough = passthrough.select(*deduped.columns)

        # Subtract the dropped duplicates so that they do not skew the most common position.
        duplicates = with_coordinates(deduped.filter("received > 1"))
        count_deltas = duplicates.selectExpr(
            "address", "lon AS x", "lat AS y", "1 - received AS count"
        )
        address_positions = most_common_positions(
            position_counts.unionByName(count_deltas), city, weight="count"
        )
        shuffled = _with_validation_result(
            _fill_missing_positions(deduped, address_positions), districts, city
        )
        unfilled = passthrough.withColumn("filled", lit(False))
        unshuffled = _with_validation_result(
            unfilled, districts, city, placed=col("placed")
        )
        curated = unshuffled.union(shuffled.hint("rebalance", *_PARTITION_COLUMNS))

        [(total_rows,)] = run_counts.selectExpr("coalesce(sum(count), 0)").collect()
        num_tasks = max(
            total_rows // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        with default_settings(
            spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}
        ):
            self._table.replace(curated, partition_by=_PARTITION_COLUMNS)

    def published(self) -> DataFrame:
        """Return the valid rows. Filters on ``year`` and ``month`` prune partitions."""
        rows = self._table.read().filter("verdict = 'published'")
        return rows.select(
            *RECORD_COLUMNS, "source", "incidentdate", "year", "month", "hour"
        )

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, with their ``reasons``."""
        rows = self._table.read().filter("verdict = 'quarantined'")
        return rows.select(*RECORD_COLUMNS, "source", "reasons")

    def account(self) -> DataFrame:
        """Return row-count reconciliation metrics per source, year and month.

        ``received`` is the sum of ``repeats`` (dropped duplicates), ``quarantined`` and
        ``published``. ``repaired`` counts the input rows changed by a repair, and ``filled`` counts
        the deduplicated rows whose position was imputed.
        """
        return (
            self._table.read()
            .groupBy("source", "year", "month")
            .agg(
                F.sum("received").alias("received"),
                F.sum("repaired").alias("repaired"),
                expr("sum(received - 1) AS repeats"),
                count_if("filled").alias("filled"),
                expr("count_if(verdict = 'quarantined') AS quarantined"),
                expr("count_if(verdict = 'published') AS published"),
            )
        )

    def superseded(self) -> list[str]:
        """Return the output paths of earlier runs, for use by a retention policy."""
        return self._table.superseded()


def _stage_repaired_rows(records: DataFrame, city: City) -> DataFrame:
    """Repair rows and stage them on shared storage with counters, dates and a ``lot`` chunk id."""
    rows = with_date_columns(with_coordinates(repair(records, city))).withColumns(
        {
            "placed": city.bounds.holds("lon", "lat").eqNullSafe(True),
            "received": lit(1).cast("long"),
            "repaired": expr("bigint(repairs != '')"),
            "lot": shiftright(monotonically_increasing_id(), _LOT_BITS),
        }
    )
    return materialize(
        rows.select(*_DEDUP_KEYS, *_DERIVED_COLUMNS, "received", "repaired", "lot"),
        "repaired",
    )


def _count_runs_and_positions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count rows per ``run`` (one month of a chunk) and per address and position, in one scan."""
    position_cols = ["address", "lon", "lat"]
    keyed = with_coordinates(rows).withColumn("run", expr(_RUN_KEY_EXPR))
    counts = checkpoint(
        keyed.groupingSets([["run"], position_cols], "run", *position_cols).count()
    )
    run_counts = counts.filter("run IS NOT NULL").select("run", "count")
    return run_counts, counts.filter("run IS NULL").selectExpr(
        "address", "lon AS x", "lat AS y", "count"
    )


def _split_by_shuffle_need(
    rows: DataFrame, run_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that can skip the shuffle and those that need it.

    A row skips the shuffle if it is known to be unique, has a position in the city, and belongs to
    a run large enough for its own output file.
    """
    large_runs = broadcast_if_small(run_counts.filter(col("count") >= _LEAST_FILE_ROWS))
    joined = rows.withColumn("run", expr(_RUN_KEY_EXPR)).join(large_runs, "run", "left")
    return split_duplicate_candidates(
        joined, _DEDUP_KEYS, also=~col("placed") | isnull("count")
    )


def _with_validation_result(
    records: DataFrame, districts: DataFrame, city: City, placed: Column | None = None
) -> DataFrame:
    """Validate the records and add the ``reasons``, ``hour`` and ``verdict`` columns."""
    status = when(col("reasons") == VALID_STATUS, "published").otherwise("quarantined")
    validated = with_rejection_reasons(records, districts, city, placed).drop("placed")
    return validated.withColumns({"hour": parse_hour("time_text"), "verdict": status})


def _fill_missing_positions(
    records: DataFrame, address_positions: DataFrame
) -> DataFrame:
    """Impute missing or out-of-bounds positions by address, and add a ``filled`` flag.

    Only the rows that need a position are joined.
    """
    to_impute = records.filter("NOT placed").join(
        broadcast_if_small(address_positions), "address", "left"
    )
    location_expr = (
        "nvl2(filled_x, concat('(', filled_y, ', ', filled_x, ')'), location_text)"
    )
    imputed = to_impute.withColumns(
        {
            "x": expr("coalesce(string(filled_x), x)"),
            "y": expr("coalesce(string(filled_y), y)"),
            "location_text": expr(location_expr),
            "filled": isnotnull("filled_x"),
        }
    )
    unchanged = records.filter("placed").select(
        *records.columns, lit(False).alias("filled")
    )
    return unchanged.union(imputed.select(*unchanged.columns))
