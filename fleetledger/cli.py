"""The command line. A command that fails ends with an error and a non-zero exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetledger.catalog import INCREMENTAL_JOBS, STREAM_JOBS, register_tables
from fleetledger.datasets import RENTALS, InputError
from fleetledger.jobs import crawl, marts, publish, refresh, reports
from fleetledger.queries import analyses, drilldowns, predictions, tables
from fleetledger.sources.tables import export_result
from fleetledger.sources.uploads import read_uploads, rejected_uploads

# Jobs run unattended. ``--conf`` overrides these.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

JOBS = {
    "refresh_marts": refresh.refresh_marts,
    "refresh_revenue_by_city": refresh.refresh_revenue_by_city,
    "vehicle_location_metrics": marts.location_job,
    "user_metrics": marts.user_job,
    "daily_metrics": marts.daily_job,
    "city_vehicle_metrics": marts.city_job,
    "location_metrics": marts.site_job,
    "normalize_rentals": publish.normalize_rentals,
    "enriched_rentals": publish.enrich_rentals,
    "quarantine_rentals": publish.quarantine_rentals,
    "repair_rentals": publish.repair_rentals,
    "user_profile_history": publish.store_profile_history,
    "vehicle_sketches": publish.store_vehicle_sketches,
}
MERGE_JOBS_BY_NAME = {job.name: job for job in INCREMENTAL_JOBS}
STREAM_JOBS_BY_NAME = {job.name: job for job in STREAM_JOBS}


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


ANALYSES = _discover_queries(analyses, tables, drilldowns)
PREDICTIONS = _discover_queries(predictions)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild stored tables from all uploads."""
    JOBS[options.name](spark, options.input, options.output)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the rows of rental files with differing headers, and list the unusable files."""
    publish.ingest_rental_files(spark, options.input, options.output)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn files with differing headers into a Parquet input folder for the other commands."""
    publish.archive_uploads(spark, options.input, options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one batch of uploads into a stored table, unless it was merged before."""
    job = MERGE_JOBS_BY_NAME[options.name](spark, options.output)
    uploads = read_uploads(spark, options.input, RENTALS)
    dimensions = (
        read_uploads(spark, options.dimensions or options.input, dataset)
        for dataset in job.dimensions
    )
    job.apply(options.batch, uploads, *dimensions)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the input folder, resuming where the last run stopped."""
    job = STREAM_JOBS_BY_NAME[options.name](
        spark, options.input, options.output, options.max_batch_bytes
    )
    query = job.start(options.every)
    finished = False
    reported = -1
    while not finished:
        finished = query.awaitTermination(10)
        for progress in query.recentProgress:
            if progress.batchId > reported and progress.observedMetrics:
                reported = progress.batchId
                for rejected in progress.observedMetrics.values():
                    for file in rejected["files"]:
                        logging.getLogger(__name__).warning("set aside %s", file)


def _rejected(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the list of the CSV files that streams set aside, with the fault of each."""
    print(
        export_result(
            rejected_uploads(spark, options.input), options.output, "rejected_uploads"
        )
    )


def _crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register Parquet folders with the schemas found in them, and save a list of their columns."""
    columns = crawl.describe_tables(spark, crawl.crawl(spark, dict(options.table)))
    print(export_result(columns, options.output, "crawled_columns"))


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save and show a standard report on the stored marts."""
    register_tables(spark, options.output)
    report = reports.REPORTS[options.name]
    if not spark.catalog.tableExists(report.table):
        raise SystemExit(f"run the job {report.mart.table.folder} before this report")
    reports.run_report(spark, options.name, options.output).show(truncate=False)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save and show the result of each of one or more queries on the stored tables."""
    register_tables(spark, options.output)
    crawl.crawl(spark, dict(options.table), in_catalog=False)
    run = reports.run_sql_file if options.file else reports.run_sql_script
    for result in run(
        spark, options.file or options.query, options.output, options.save_as
    ):
        result.show(truncate=False)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save an analysis of the uploads."""
    result = ANALYSES[options.name](spark, options.input)
    print(export_result(result, options.output, options.name))


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn from the rentals before a date, and save the predictions from that date on."""
    result = PREDICTIONS[options.name](spark, options.input, options.cutoff)
    print(export_result(result, options.output, options.name))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetledger", description="Rental analytics on Spark."
    )
    parser.add_argument(
        "--database", help="catalog database for tables; created if missing"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, dest="command")

    def command(
        action: Callable, names: Sequence[str] = (), reads_uploads: bool = True
    ):
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        arguments = commands.add_parser(name, help=summary, description=summary)
        arguments.set_defaults(action=action)
        if names:
            arguments.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        if reads_uploads:
            arguments.add_argument("input", help="folder with the uploaded datasets")
        arguments.add_argument("output", help="folder of the stored tables and results")
        return arguments

    command(_job, list(JOBS))
    command(_ingest)
    command(_archive)
    merge = command(_merge, list(MERGE_JOBS_BY_NAME))
    merge.add_argument("--batch", required=True, help="a name that no other batch has")
    merge.add_argument(
        "--dimensions", help="folder with all users, if the input folder has none"
    )
    stream = command(_stream, list(STREAM_JOBS_BY_NAME))
    stream.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="divide a backlog into such batches"
    )
    command(_rejected)

    command(_report, list(reports.REPORTS), reads_uploads=False)
    sql = command(_sql, reads_uploads=False)
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("--query", help="statements, separated by semicolons")
    source.add_argument("--file", help="a file with the statements")
    sql.add_argument("--save-as", default="ad_hoc", help="name of the result's folder")
    for reader in (sql, command(_crawl, reads_uploads=False)):
        reader.add_argument(
            "--table", action="append", default=[], type=_setting, metavar="NAME=FOLDER"
        )
    command(_analyze, list(ANALYSES))
    predict = command(_predict, list(PREDICTIONS))
    predict.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("fleetledger").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"fleetledger {options.command}")
    spark = builder.config(map=SESSION_DEFAULTS | dict(options.conf)).getOrCreate()
    if options.database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [options.database])
        spark.catalog.setCurrentDatabase(options.database)
    try:
        options.action(spark, options)
    except (
        InputError,
        reports.StatementError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        raise SystemExit(str(error)) from error
