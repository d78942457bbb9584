"""Run a corpus job: ``python -m blotter.llm JOB --data FOLDER --out FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.llm import jobs

_JOBS = {
    job.__name__: job
    for job in (
        jobs.document_quality,
        jobs.exact_copies,
        jobs.near_copies,
        jobs.personal_data,
        jobs.toxicity_scores,
        jobs.license_notices,
        jobs.trigram_scores,
        jobs.source_mix,
        jobs.packed_sequences,
        jobs.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. Spark configuration comes from spark-submit."""
    parser = argparse.ArgumentParser(
        prog="blotter.llm", description="Prepare training data."
    )
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("blotter").getOrCreate()
    _JOBS[args.job](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
