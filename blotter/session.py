"""Local-mode SparkSession setup. On a cluster, pass the library any existing session instead."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# On small data, query planning and code generation take longer than execution. These settings
# cache generated code and disable overhead needed only for the Spark UI or shared sessions.
_LOCAL_MODE_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local session that retries failed tasks once. Uses all cores by default."""
    cores = cores or os.cpu_count()
    return (
        SparkSession.builder.master(f"local[{cores}, 2]")
        .appName("blotter")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map={**_LOCAL_MODE_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
