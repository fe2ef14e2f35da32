"""Queries that write a row-level table or summary to a new output folder and read it back."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.jobs import publish
from fleetledger.jobs.marts import DAILY_MART
from fleetledger.plans import estimates
from fleetledger.queries import compute_mart
from fleetledger.sources.workspace import create_output_folder


def normalize_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with typed columns, plus their duration and start date."""
    return publish.normalize_rentals(spark, data_dir, create_output_folder(spark))


def enriched_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with current labels and register the ``enriched_rentals`` temp view."""
    return publish.enrich_rentals(
        spark, data_dir, create_output_folder(spark), in_catalog=False
    )


def ingest_rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all rental files that have a valid header and return their rows."""
    return publish.ingest_rental_files(spark, data_dir, create_output_folder(spark))


def unread_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the unprocessed small files and compute the daily mart from the archives."""
    archive_dir = create_output_folder(spark)
    publish.archive_uploads(spark, data_dir, archive_dir)
    return compute_mart(spark, archive_dir, DAILY_MART)


def quarantine_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals that fail validation, with the failure reasons."""
    return publish.quarantine_rentals(spark, data_dir, create_output_folder(spark))


def repair_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with malformed values repaired, plus the names of the changed columns."""
    return publish.repair_rentals(spark, data_dir, create_output_folder(spark))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user profile with its validity period."""
    return publish.store_profile_history(spark, data_dir, create_output_folder(spark))


def approx_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per location and month, with rollups over either dimension."""
    sketches = publish.store_vehicle_sketches(
        spark, data_dir, create_output_folder(spark)
    )
    return estimates.approx_unique_vehicles(sketches)
