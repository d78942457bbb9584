"""Fault injection helpers that simulate job crashes and task failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from blotter.sources.files import HadoopFolder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(table: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before (or just ``after``) the table's commit marker is written."""
    original_write_text = HadoopFolder.write_text

    def crashing_write_text(folder: HadoopFolder, name: str, text: str) -> None:
        should_crash = folder.path.endswith(table) and name.startswith("_commits/")
        if after or not should_crash:
            original_write_text(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    with patch.object(HadoopFolder, "write_text", crashing_write_text):
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields its last batch."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)
