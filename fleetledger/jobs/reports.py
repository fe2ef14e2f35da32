"""Run reports and ad hoc SQL against the registered marts, and export the results."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetledger.jobs.marts import (
    CITY_MART,
    CORE_MARTS,
    DAILY_MART,
    LOCATION_MART,
    USER_MART,
    Mart,
    read_inputs,
)
from fleetledger.plans import reports as plans
from fleetledger.plans.quality import mart_reconciliation
from fleetledger.sources.storage import Folder
from fleetledger.sources.tables import export_result, read_result

_SQL_TOKEN = re.compile(
    r"""--[^\n]* | /\* | \b[rR](?:'[^']*'|"[^"]*") | '(?:\\.|[^'\\])*+' | "(?:\\.|[^"\\])*+"
      | `[^`]*` | \w+ | \S""",
    re.DOTALL | re.VERBOSE,
)
_COMMENT_BRACKET = re.compile(r"/\*|\*/")


class StatementError(ValueError):
    """Raised when a SQL statement fails. Results of earlier statements remain saved."""


@dataclass(frozen=True)
class Report:
    """A report's query plan, its source mart, and the registered table name it reads."""

    plan: Callable[[DataFrame], DataFrame]
    mart: Mart
    table: str


REPORTS = {
    report.plan.__name__: report
    for report in (
        Report(
            plans.top_revenue_locations, LOCATION_MART, "vlm_vehicle_location_metrics"
        ),
        Report(plans.revenue_summary, LOCATION_MART, "vlm_vehicle_location_metrics"),
        Report(
            plans.top_vehicle_type_per_location,
            LOCATION_MART,
            "vlm_vehicle_location_metrics",
        ),
        Report(plans.top_rental_hours, LOCATION_MART, "vlm_vehicle_location_metrics"),
        Report(plans.most_active_users, USER_MART, "user_user_metrics"),
        Report(plans.top_spending_users, USER_MART, "user_user_metrics"),
        Report(plans.top_spenders_by_id, USER_MART, "user_transaction_metrics"),
        Report(plans.daily_trend, DAILY_MART, "daily_daily_metrics"),
        Report(plans.peak_revenue_day, DAILY_MART, "daily_daily_metrics"),
        Report(plans.revenue_by_city, CITY_MART, "vehicle_location_metrics"),
        Report(plans.top_revenue_cities, CITY_MART, "vehicle_location_metrics"),
        Report(plans.most_rented_vehicle_type, CITY_MART, "vehicle_location_metrics"),
    )
}


def run_report(spark: SparkSession, name: str, output_dir: str) -> DataFrame:
    """Run a standard report against its registered mart and save it to ``results/<name>``."""
    report = REPORTS[name]
    result = report.plan(spark.table(report.table))
    # Reports have at most one row per day or location, and a single file preserves row order.
    return read_result(
        spark, export_result(result.coalesce(1), output_dir, name), result.schema
    )


def split_statements(text: str) -> list[str]:
    """Split SQL on semicolons outside comments and quotes, skipping comment-only statements."""
    statements, start, pos, depth = [], None, 0, 0
    while token := (_COMMENT_BRACKET if depth else _SQL_TOKEN).search(text, pos):
        pos = token.end()
        if token[0] in ("/*", "*/"):
            depth += 1 if token[0] == "/*" else -1
        elif token[0] == ";":
            statements += [] if start is None else [text[start : token.start()]]
            start = None
        elif start is None and not token[0].startswith("--"):
            start = token.start()
    if depth:
        raise StatementError(
            f"statement {len(statements) + 1} has a comment that is not closed"
        )
    return statements if start is None else [*statements, text[start:]]


def _run_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run a statement in parentheses so that Spark rejects non-queries such as ``DROP TABLE``."""
    return spark.sql(f"({statement}\n)")


def run_sql(
    spark: SparkSession, statement: str, output_dir: str, name: str
) -> DataFrame:
    """Run one query on the registered tables, save it to ``results/<name>``, and read it back."""
    statements = split_statements(statement)
    if len(statements) != 1:
        raise StatementError(f"expected one statement, but found {len(statements)}")
    result = _run_query(spark, statements[0])
    return read_result(spark, export_result(result, output_dir, name), result.schema)


def run_sql_script(
    spark: SparkSession, text: str, output_dir: str, name: str
) -> list[DataFrame]:
    """Run the queries of a SQL script in order and return their saved results.

    Results are saved to ``results/<name>-1`` and so on, or ``results/<name>`` for a single query.
    """
    statements = split_statements(text)
    saved_results = []
    for index, statement in enumerate(statements, 1):
        try:
            result = _run_query(spark, statement)
            path = export_result(
                result, output_dir, f"{name}-{index}" if statements[1:] else name
            )
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(
                f"statement {index} failed: {statement}\n{error}"
            ) from error
        saved_results.append(read_result(spark, path, result.schema))
    return saved_results


def run_sql_file(
    spark: SparkSession, path: str, output_dir: str, name: str
) -> list[DataFrame]:
    """Read a script from any Spark-accessible file system and run it with ``run_sql_script``."""
    parent_dir, _, filename = str(path).rpartition("/")
    text = Folder(spark, parent_dir or ".").read_text(filename).removeprefix("\ufeff")
    return run_sql_script(spark, text, output_dir, name)


def reconcile_marts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the totals of the registered core marts against the source rentals."""
    rentals, _ = read_inputs(spark, input_dir, [])
    return mart_reconciliation(
        rentals, *(spark.table(mart.table.names[0]) for mart in CORE_MARTS)
    )
