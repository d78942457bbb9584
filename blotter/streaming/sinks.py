"""Streaming table sinks. Each resumes after a restart without losing or duplicating rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.operators.ranking import get_first_per_group
from blotter.sources.versioned import VersionedTable
from blotter.workspace import default_settings

# Applied only when the session does not already set these keys.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable(ABC):
    """Base class for a streaming sink that stores its output and checkpoint under one path."""

    def __init__(self, stream: DataFrame, path: str) -> None:
        self._stream = stream
        self._output = f"{path}/table"
        self._checkpoint = f"{path}/checkpoint"

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that updates the table on a processing-time trigger until stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its output mode and sink configured."""

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        # A query copies the session config on start, so the defaults can be unset afterwards.
        with default_settings(self._stream.sparkSession, _STATE_STORE_DEFAULTS):
            return (
                self._writer()
                .trigger(**trigger)
                .start(checkpointLocation=self._checkpoint)
            )


class AppendOnlyTable(StreamingTable):
    """Append-only Parquet table. Spark's file sink metadata log tracks the committed files."""

    def __init__(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(stream, path)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        return self._stream.sparkSession.read.schema(self._stream.schema).parquet(
            self._output
        )

    def _writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.format("parquet").option("path", self._output)
        return writer.partitionBy(*self._partition_by)


class UpsertTable(StreamingTable):
    """Merge-on-read table that upserts rows by key.

    Each micro-batch commits only the changed rows, so write cost scales with batch size rather than
    table size. Reads select the latest row per key, and commits are periodically compacted.

    Args:
        keys: Primary key columns.
        newest_first: Sort order that ranks the latest row for a key first. If omitted, each batch
            must have at most one row per key (as in an aggregation), and the last write wins.
        view: Optional transformation that ``read`` applies to the deduplicated rows.
        compact_after: Number of live commits that triggers compaction.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        keys: Sequence[str],
        newest_first: Sequence[Column] = (),
        view: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 30,
    ) -> None:
        super().__init__(stream, path)
        self._table = VersionedTable(stream.sparkSession, self._output, stream.schema)
        self._keys = keys
        self._newest_first = newest_first
        self._view = view
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        latest_df = self._newest(self._table.read(with_commit=True))
        return self._view(latest_df) if self._view else latest_df

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        commits = self._table.live_commits()
        updates_df = batch_df.withColumn("commit", lit(batch_id))
        if commits and commits[-1].version >= batch_id:
            # A replayed batch is already committed, but must still run to rebuild the state store.
            batch_df.write.format("noop").mode("append").save()
        elif len(commits) < self._compact_after:
            self._table.append(
                self._newest(updates_df) if self._newest_first else batch_df, batch_id
            )
        else:
            combined_df = updates_df.unionByName(self._table.read(with_commit=True))
            self._table.replace(self._newest(combined_df), batch_id)

    def _newest(self, df: DataFrame) -> DataFrame:
        order_by = [*self._newest_first, desc("commit")]
        return get_first_per_group(df, self._keys, order_by).drop("commit")
