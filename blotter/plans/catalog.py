"""Registry of all jobs by name, used by the CLI and by tests that cover every job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (
    addresses,
    clusters,
    districts,
    estimates,
    maintenance,
    models,
    places,
    quality,
    questions,
    recipes,
    streams,
    trends,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    questions,
    recipes,
    quality,
    trends,
    districts,
    places,
    addresses,
    clusters,
    estimates,
    models,
    maintenance,
    streams,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
