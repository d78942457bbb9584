"""Versioned Parquet tables with atomic commits and idempotent writes."""

import json
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from blotter.sources.files import HadoopFolder
from blotter.workspace import default_settings

# Concurrent writers let a task write a few partitions without sorting and spilling all its rows.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Commit(NamedTuple):
    """Metadata for a completed write."""

    version: int
    folder: str
    kind: str


class VersionedTable:
    """A directory of versioned Parquet writes, each committed by a marker file created last.

    A partial write has no marker and is never read. Files are never overwritten or deleted, so a
    job can read and replace the table in one step without affecting concurrent readers.
    ``superseded`` lists the paths that a retention policy may delete. Assumes a single writer.

    Args:
        schema: The schema of the empty table before its first commit. If omitted, reading before
            the first commit raises an error.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = str(path)
        self._folder = HadoopFolder(spark, self.path)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return next((commit.version for commit in self._newest_first()), -1)

    def versions(self) -> set[int]:
        """Return all committed versions, including superseded ones."""
        return {commit.version for commit in self._newest_first()}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version() >= 0

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Append ``df``. Skip and return False if the table is already at or past ``version``."""
        return self._write(df, "append", version, partition_by)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Replace the table's contents with ``df``, unless it is already at or past ``version``."""
        return self._write(df, "replace", version, partition_by)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions_to_clear: Sequence[str] = (),
    ) -> None:
        """Replace whole partitions. Use ``read_newest_partitions`` to read the result.

        Replaces the partitions present in ``df``, plus those in ``partitions_to_clear`` (such as
        ``year=2016/month=3``) even if ``df`` has no rows for them. The commit stores a manifest
        mapping each partition to its commit, so readers do not need to list other commits.
        """
        self._write(df, "partitions", None, partition_by, partitions_to_clear)

    def live_commits(self, as_of: int | None = None) -> list[Commit]:
        """Return the commits in the snapshot: the last full replacement and all later commits."""
        commits = []
        for commit in self._newest_first():
            if as_of is None or commit.version <= as_of:
                commits.append(commit)
                if commit.kind == "replace":
                    break
        return commits[::-1]

    def read(self, as_of: int | None = None, with_commit: bool = False) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version ``as_of``.

        ``with_commit`` adds a ``commit`` column with the version that wrote each row.
        """
        commits = self.live_commits(as_of)
        df = self._read(commits, [commit.folder for commit in commits])
        version = substring_index("commit", "_", 1).cast("long")
        return df.withColumn("commit", version) if with_commit else df.drop("commit")

    def read_commits(
        self, commits: Sequence[Commit], partition_glob: str | None = None
    ) -> DataFrame:
        """Read the given commits, optionally only the partitions matching ``partition_glob``."""
        folders = [commit.folder for commit in commits]
        if partition_glob:
            matches = self._folder.names(
                f"commit=*/{partition_glob}", 2 + partition_glob.count("/")
            )
            commit_folders = set(folders)
            folders = [name for name in matches if name.split("/")[0] in commit_folders]
        return self._read(commits, folders).drop("commit")

    def read_newest_partitions(self) -> DataFrame:
        """Read each partition from the latest commit that replaced it."""
        latest_commits = list(islice(self._newest_first(), 1))
        folders = [
            f"{folder}/{partition}" for partition, folder in self._holders().items()
        ]
        return self._read(latest_commits, folders).drop("commit")

    def superseded(self) -> list[str]:
        """Return the paths of commits and partitions that later commits have superseded."""
        live_commits = set(self.live_commits())
        manifest = self._holders()
        folders = []
        for commit in self._newest_first():
            if commit not in live_commits:
                folders.append(commit.folder)
            elif commit.kind == "partitions":
                entries = self._holders(commit).items()
                folders += [
                    f"{f}/{p}"
                    for p, f in entries
                    if f == commit.folder != manifest.get(p)
                ]
        return [f"{self.path}/{folder}" for folder in folders]

    def _holders(self, commit: Commit | None = None) -> dict[str, str]:
        """Return the partition-to-commit-folder manifest of ``commit``, by default the latest."""
        commit = commit or next(self._newest_first(), None)
        if commit is None or commit.kind != "partitions":
            return {}
        return json.loads(self._folder.read_text(f"{commit.folder}/_partitions.json"))

    def _newest_first(self) -> Iterator[Commit]:
        # If multiple attempts committed the same version, use only one of them.
        markers = self._folder.names("_commits/*")
        for version, attempts in groupby(
            markers, key=lambda marker: int(marker.split("_")[0])
        ):
            commit_id, kind = next(attempts).split(".")
            yield Commit(version, f"commit={commit_id}", kind)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
        partitions_to_clear: Sequence[str] = (),
    ) -> bool:
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        commit_id = f"{version:010d}_{uuid.uuid4().hex[:8]}"
        with default_settings(df.sparkSession, _WRITE_SETTINGS if partition_by else {}):
            df.write.partitionBy(*partition_by).parquet(
                f"{self.path}/commit={commit_id}"
            )
        if kind == "partitions":
            pattern = "/".join(f"{column}=*" for column in partition_by)
            written_partitions = self._folder.names(
                f"commit={commit_id}/{pattern}", len(partition_by)
            )
            manifest = {
                p: folder
                for p, folder in self._holders().items()
                if p not in partitions_to_clear
            }
            manifest |= dict.fromkeys(written_partitions, f"commit={commit_id}")
            self._folder.write_text(
                f"commit={commit_id}/_partitions.json", json.dumps(manifest)
            )
        self._folder.write_text(f"commit={commit_id}/_schema.json", df.schema.json())
        self._folder.write_text(f"_commits/{commit_id}.{kind}", "")
        return True

    def _read(self, commits: Sequence[Commit], folders: Sequence[str]) -> DataFrame:
        schema = self._schema
        if commits:
            schema_json = self._folder.read_text(f"{commits[-1].folder}/_schema.json")
            schema = StructType.fromJson(json.loads(schema_json))
        if schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        schema = schema.toNullable().add("commit", "string")
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)
