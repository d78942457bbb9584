"""Helpers for asserting limits on a job's shuffle size and input row count."""

import os
import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

from tests.builders import make_record

_TEXT_BYTES = 1000


def make_wide_records(count: int) -> list[dict]:
    """Return distinct records, each with a long random description that resists compression."""
    rng = random.Random(0)
    texts = (rng.randbytes(_TEXT_BYTES // 2).hex() for _ in range(count))
    return [
        make_record(record_id=i, incidntnum=str(1 + i // 2), descript=text)
        for i, text in enumerate(texts)
    ]


@contextmanager
def shuffling_less_than(spark: SparkSession, wide_rows: int) -> Iterator[None]:
    """Assert that the block's new shuffle files are smaller than `wide_rows` wide records."""
    disk_manager = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
    )

    def get_file_sizes() -> dict[str, int]:
        sizes = {}
        for path in disk_manager.getAllFiles().mkString("\n").splitlines():
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
        return sizes

    sizes_before = get_file_sizes()
    yield
    shuffle_bytes = sum(
        size for path, size in get_file_sizes().items() if path not in sizes_before
    )
    assert (
        shuffle_bytes < wide_rows * _TEXT_BYTES
    ), f"{shuffle_bytes} bytes were shuffled"


@contextmanager
def reading_less_than(spark: SparkSession, rows: int) -> Iterator[None]:
    """Assert that the block's tasks read at least one but fewer than `rows` rows from files."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.statusTracker()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    rows_read = sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
    assert 0 < rows_read < rows, f"{rows_read} rows were read"
