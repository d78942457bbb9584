"""Deterministic stratified sampling with exact sample sizes.

Each row gets a sampling key between 0 and 1, hashed from its values and the seed, and the rows
with the lowest keys in each stratum are selected. The sample therefore depends on the data and
the seed, but not on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, struct

from blotter.functions.text import fingerprint
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import get_first_per_group
from blotter.workspace import checkpoint

_ROW_HASH_COLUMNS = ["_row", "_row_check"]

# The second scan recomputes sampling keys for this many copies of each row, so it can tell without
# a lookup whether one of them may have been selected.
_TYPICAL_DUPLICATE_COUNT = 3


def stratified_sample(
    records: DataFrame,
    strata: Sequence[str],
    one_in: int = 100,
    seed: int = 0,
    copies_per_task: int = 1_000_000,
    margin: float = 25,
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows without replacement from each stratum of n rows.

    Null is a valid value in any stratum column. To avoid sorting whole strata, only sampling keys
    below a threshold that almost certainly covers the sample are kept (Meng, "Scalable simple
    random sampling and stratified sampling", 2013), and these are ranked within narrow buckets.
    Selection shuffles only 128-bit hashes. A second scan fetches the selected rows, skipping those
    whose keys exceed the threshold.

    Args:
        copies_per_task: Maximum number of duplicates of one row that a single task generates
            sampling keys for. Larger duplicate groups are split across tasks.
        margin: The threshold is too low with probability ``exp(-margin)``. Sampling is then
            retried with a higher threshold, so the margin never changes the result.
    """
    columns = records.columns
    threshold_sql = (
        f"(_quota + {margin} + sqrt({margin} * ({margin} + 2 * _quota))) / _rows"
    )
    quotas = checkpoint(
        records.groupBy(*strata)
        .agg(count("*").alias("_rows"))
        .withColumn("_quota", expr(f"(_rows + {one_in - 1}) div {one_in}"))
        .select(
            struct(*strata).alias("_stratum"),
            "_quota",
            expr(threshold_sql).alias("_bar"),
        )
    )
    thresholds = broadcast_if_small(quotas, store=False)
    hashes = dict(
        zip(
            _ROW_HASH_COLUMNS, [fingerprint(columns, seed), fingerprint(columns, ~seed)]
        )
    )
    hashed = records.withColumns({"_stratum": struct(*strata), **hashes})
    candidate_hashes = (
        hashed.groupBy("_stratum", *_ROW_HASH_COLUMNS)
        .agg(count("*").alias("_copies"))
        .join(thresholds, "_stratum")
        .filter(f"_copies > 1 OR {_sampling_key_sql('1L')} < _bar")
    )
    candidates = checkpoint(
        _explode_duplicates(candidate_hashes, copies_per_task)
        .withColumn("_ticket", expr(_sampling_key_sql("_copy")))
        .filter("_ticket < _bar")
    )

    candidate_counts = quotas.join(
        candidates.groupBy("_stratum").count(), "_stratum", "left"
    )
    if not candidate_counts.filter("coalesce(count, 0) < _quota").isEmpty():
        return stratified_sample(
            records, strata, one_in, seed, copies_per_task, 4 * margin + 25
        )

    selected_hashes = checkpoint(
        _take_stratum_quota(candidates)
        .groupBy(*_ROW_HASH_COLUMNS, "_bar")
        .agg(count("*").alias("_copies"))
    )
    first_keys_sql = ", ".join(
        _sampling_key_sql(f"{i + 1}L") for i in range(_TYPICAL_DUPLICATE_COUNT)
    )
    passes_prefilter = expr(f"least({first_keys_sql}) < _bar")
    prefilter_misses = selected_hashes.filter(~passes_prefilter).select(
        *_ROW_HASH_COLUMNS, lit(True).alias("_hidden")
    )
    selected_rows = (
        hashed.join(thresholds, "_stratum")
        .join(
            broadcast_if_small(prefilter_misses, store=False), _ROW_HASH_COLUMNS, "left"
        )
        .filter(passes_prefilter | col("_hidden"))
        .join(
            broadcast_if_small(selected_hashes.drop("_bar"), store=False),
            _ROW_HASH_COLUMNS,
        )
    )
    return _explode_duplicates(
        get_first_per_group(selected_rows, _ROW_HASH_COLUMNS, _ROW_HASH_COLUMNS),
        copies_per_task,
    ).select(*columns)


def _take_stratum_quota(candidates: DataFrame) -> DataFrame:
    """Return the ``_quota`` rows with the lowest sampling keys in each stratum."""
    bucket_cols = ["_stratum", "_band"]
    bucketed = candidates.withColumn(
        "_band", expr("floor(_ticket / _bar * sqrt(_quota))")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("_band")
    )
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (cumulative_count - col("count")).alias("_ahead"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("_ticket", *_ROW_HASH_COLUMNS)
    )
    ranked = bucketed.join(offsets, bucket_cols).withColumn(
        "_place", col("_ahead") + rank_in_bucket
    )
    return ranked.filter("_place <= _quota")


def _sampling_key_sql(copy_index: str) -> str:
    return f"shiftrightunsigned(xxhash64(_row, {copy_index}), 11) / {2**53}D"


def _explode_duplicates(distinct_rows: DataFrame, copies_per_task: int) -> DataFrame:
    """Repeat each row ``_copies`` times, indexed by ``_copy`` so each gets its own sampling key."""
    last_copy_sql = f"least(_first + {copies_per_task - 1}, _copies)"
    return (
        distinct_rows.selectExpr(
            "*", f"explode(sequence(1, _copies, {copies_per_task})) AS _first"
        )
        .repartition(
            distinct_rows.sparkSession.sparkContext.defaultParallelism, "_row", "_first"
        )
        .selectExpr("*", f"explode(sequence(_first, {last_copy_sql})) AS _copy")
    )
