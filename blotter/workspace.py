"""Checkpoint and materialize intermediate data on shared storage that survives executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import gc
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NARROW_ROWS_PER_TASK = 10_000

# Spark's default batches of thousands of rows reach tens of megabytes when rows hold documents.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# When materializing a large DataFrame, clean up shuffle files and use small batches for wide rows.
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_SETTINGS,
}

# Keep row groups small even when single rows hold megabytes, so that files remain splittable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage.

    If none is configured, local mode falls back to a temporary directory. On a cluster this raises
    ``RuntimeError``, because executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if root_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(root_dir or tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for the tables written by a single job run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that later steps read stored rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and discard its size statistics, for use in iterative joins.

    Spark estimates a join's size as the product of its input sizes. Across iterations, the number
    of digits in that estimate grows exponentially, until planning takes longer than execution.
    """
    jdf, spark = checkpoint(df)._jdf, df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a narrow DataFrame and return it with its row count.

    Intended for loops whose data shrinks on each iteration. Small partitions are coalesced to avoid
    the overhead of nearly empty tasks in later iterations.
    """
    checkpointed_df = checkpoint_and_reset_stats(df)
    row_count = checkpointed_df.count()
    return checkpointed_df.coalesce(1 + row_count // _NARROW_ROWS_PER_TASK), row_count


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    Prefer this to ``checkpoint`` for large DataFrames that benefit from column pruning or predicate
    pushdown. Upstream shuffle files are released as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, prefix)
    with default_settings(spark, _MATERIALIZE_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced broadcasts, shuffle files and checkpoints.

    Spark detects them only on garbage collection, which by default may run as rarely as every 30
    minutes. Jobs with many short steps should call this between phases to prevent buildup.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session config defaults without overriding keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
