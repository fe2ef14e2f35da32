"""Nightly workflows that rebuild and register the marts, then export a summary report."""

import logging
from collections.abc import Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from fleetledger.datasets import InputError
from fleetledger.jobs.marts import CITY_MART, CORE_MARTS, USER_MART, Mart, build_marts
from fleetledger.jobs.reports import run_report

log = logging.getLogger(__name__)

RETRY_DELAYS_S = (5, 10, 20)


def publish_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    marts: Sequence[Mart],
    retry_waits_s: Sequence[float] = RETRY_DELAYS_S,
) -> None:
    """Rebuild ``marts`` and register them in the current database once all writes succeed.

    Failed marts are retried after each delay in ``retry_waits_s`` with a fresh input listing.
    Completed marts are not rebuilt. ``InputError`` is raised immediately, since retrying cannot
    fix invalid input.
    """
    completed: set[Mart] = set()
    for delay_s in (*retry_waits_s, None):
        pending = [mart for mart in marts if mart not in completed]
        try:
            build_marts(spark, input_dir, output_dir, pending, on_stored=completed.add)
            break
        except Exception as error:
            if delay_s is None or isinstance(error, InputError):
                raise
            log.warning(
                "building the marts failed; retrying in %s s", delay_s, exc_info=True
            )
            sleep(delay_s)
    for mart in marts:
        mart.table.register(spark, output_dir)


def refresh_marts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the location, user and daily marts, then export the top locations by revenue."""
    publish_marts(spark, input_dir, output_dir, CORE_MARTS)
    return run_report(spark, "revenue_summary", output_dir)


def refresh_revenue_by_city(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the city and user marts, then export revenue by city."""
    publish_marts(spark, input_dir, output_dir, (CITY_MART, USER_MART))
    return run_report(spark, "revenue_by_city", output_dir)
