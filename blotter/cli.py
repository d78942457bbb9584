"""The command line. Run it with ``python -m blotter``, or hand ``__main__.py`` to spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from blotter.analyses import questions, statements
from blotter.analyses.report import Report
from blotter.functions.geo import Box
from blotter.maintenance.corrections import CorrectedRecords, MonthlyCounts
from blotter.maintenance.curation import CuratedRecords
from blotter.maintenance.loading import ExportLoader
from blotter.maintenance.publishing import MonthlyTable
from blotter.maintenance.validation import ValidatedRecords
from blotter.plans.catalog import JOBS
from blotter.sources.exports import read_exported_incidents
from blotter.sources.tables import read_incidents, read_table, stream_table
from blotter.sources.views import run_sql
from blotter.streaming import counts, records

_STREAMS = {
    build.__name__: build
    for build in (
        counts.category_counts,
        counts.hourly_district_counts,
        counts.area_sliding_counts,
        counts.address_bursts,
        records.message_archive,
        records.current_records,
        records.quick_corrections,
        records.routed_reports,
    )
}

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--exports": {"required": True, "help": "folder of the CSV exports"},
    "--table": {
        "required": True,
        "help": "folder of the lasting table, reused from run to run",
    },
    "--out": {
        "help": "new folder for the result; without it, the first rows are printed"
    },
}

# What the standard questions can be asked about. Each is an option, such as --month-day.
_PARAMETERS = {
    "years": {"nargs": "+", "type": int},
    "dates": {"nargs": "+", "metavar": "MM/DD/YYYY"},
    "box": {"nargs": 4, "type": float, "metavar": ("WEST", "EAST", "SOUTH", "NORTH")},
    "category": {},
    "districts": {"nargs": "+"},
    "weekday": {},
    "date": {"metavar": "MM/DD/YYYY"},
    "month_day": {"metavar": "MM/DD"},
    "month_days": {"nargs": "+", "metavar": "MM/DD"},
    "after_year": {"type": int},
    "k": {"type": int, "help": "how many of the busiest districts"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Spark's settings come from spark-submit or its defaults file."""
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32} {job.__doc__}")
    else:
        options.run(SparkSession.builder.appName("blotter").getOrCreate(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Analyse police incident records."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(run: Callable[..., None], *flags: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        subparser.set_defaults(run=run)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    run = command(_run, "--data", "--out")
    run.add_argument("job", choices=JOBS, metavar="job")
    report = command(_report, "--exports", "--out")
    command(_convert, "--exports", "--data")
    sql = command(_sql, "--data", "--out")
    for asking, (name, settings) in product((run, report, sql), _PARAMETERS.items()):
        asking.add_argument(f"--{name.replace('_', '-')}", **settings)
    sql.add_argument("statement")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    command(_load, "--exports", "--table")
    command(_curate, "--data", "--exports", "--table")
    for maintain in (_validate, _publish, _merge, _refresh):
        command(maintain, "--data", "--table")
    stream = command(_stream, "--data", "--table")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job. The standard questions and typed_sql_view take parameters."""
    if question := questions.QUESTIONS.get(options.job):
        tally = question(**_collect_parameters(options, question))
        _write_or_show(tally.over(read_incidents(spark, options.data)), options.out)
    else:
        job = JOBS[options.job]
        taker = statements.bindings if options.job == "typed_sql_view" else job
        _write_or_show(
            job(spark, options.data, **_collect_parameters(options, taker)), options.out
        )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer all standard questions from CSV exports."""
    asked = questions.standard_questions(**_collect_parameters(options))
    report = Report.from_exports(spark, options.exports, asked)
    if options.out:
        report.write(options.out)
        return
    for name, result in report.results.items():
        print(name)
        _write_or_show(result)


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn CSV exports into the incidents table of a new data folder."""
    _write_or_show(
        read_exported_incidents(spark, options.exports),
        f"{options.data}/incidents.parquet",
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL over the views incident_records and typed_incident_records."""
    values = statements.bindings(
        **_collect_parameters(options, statements.bindings)
    ) | dict(options.param)
    _write_or_show(
        run_sql(read_incidents(spark, options.data), options.statement, values),
        options.out,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV exports that have not been loaded yet."""
    loader = ExportLoader(spark, options.table)
    loader.load(options.exports)
    _write_or_show(loader.files())


def _curate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the analysis-ready table from the records, the feed and the CSV exports."""
    table = CuratedRecords(spark, options.table)
    names = ("incidents", "incident_feed", "districts")
    table.curate(
        *(read_table(spark, options.data, name) for name in names), options.exports
    )
    _write_or_show(table.account())


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sort the records into accepted and quarantined ones."""
    tables = ValidatedRecords(spark, options.table)
    districts = read_table(spark, options.data, "districts")
    tables.validate(read_incidents(spark, options.data), districts)
    _write_or_show(tables.summary())


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the typed records by year and month."""
    table = MonthlyTable(spark, options.table)
    table.publish(read_incidents(spark, options.data))
    _write_or_show(table.summary())


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the feed into the records."""
    table = CorrectedRecords(spark, options.table, read_incidents(spark, options.data))
    table.merge(read_table(spark, options.data, "incident_feed"))
    _write_or_show(table.read())


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the stored monthly counts up to date from the feed."""
    table = MonthlyCounts(spark, options.table, read_incidents(spark, options.data))
    table.refresh(read_table(spark, options.data, "incident_feed"))
    _write_or_show(table.restatement())


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a streaming table up to date, once or continuously."""
    build = _STREAMS[options.name]
    source = "incidents" if build is counts.category_counts else "incident_feed"
    inputs = [stream_table(spark, options.data, source)]
    if build is counts.area_sliding_counts:
        inputs.append(read_table(spark, options.data, "areas"))
    table = build(*inputs, options.table)
    if options.every:
        table.start(options.every).awaitTermination()
    else:
        _write_or_show(table.catch_up().read())


def _collect_parameters(
    options: argparse.Namespace, taker: Callable | None = None
) -> dict:
    """The parameters that were given. One that ``taker`` does not take is an error."""
    given = {
        name: value
        for name in _PARAMETERS
        if (value := getattr(options, name)) is not None
    }
    if taker and (unused := given.keys() - inspect.signature(taker).parameters.keys()):
        raise SystemExit(
            f"These parameters do not apply here: {', '.join(sorted(unused))}"
        )
    return {
        name: Box(*value) if name == "box" else value for name, value in given.items()
    }


def _write_or_show(result: DataFrame, folder: str | None = None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=40)
