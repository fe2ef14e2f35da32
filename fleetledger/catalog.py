"""Expose the job tables in an output directory as Spark SQL views."""

from pyspark.sql import SparkSession

from fleetledger.jobs.incremental import DailyMetrics, LatestRentals, UserMetrics
from fleetledger.jobs.marts import ALL_MARTS
from fleetledger.jobs.publish import PUBLISHED_TABLES
from fleetledger.sources.storage import Folder
from fleetledger.streaming.alerts import DoubleBookingAlerts
from fleetledger.streaming.ingest import RentalIngest, ResendFilter
from fleetledger.streaming.metrics import (
    LiveDailyMetrics,
    LiveLocationMetrics,
    LocationDemand,
)
from fleetledger.streaming.renters import SignupConversion, UserSessions

STORED_TABLES = (*(mart.table for mart in ALL_MARTS), *PUBLISHED_TABLES)
INCREMENTAL_JOBS = (LatestRentals, DailyMetrics, UserMetrics)
STREAM_JOBS = (
    RentalIngest,
    ResendFilter,
    LiveDailyMetrics,
    LiveLocationMetrics,
    LocationDemand,
    UserSessions,
    SignupConversion,
    DoubleBookingAlerts,
)


def register_tables(spark: SparkSession, output_dir: str) -> None:
    """Register every table in ``output_dir`` as a temporary view, so no metastore is needed.

    Incremental and streaming tables are read as of their last committed batch.
    """
    folder = Folder(spark, output_dir)
    for table in STORED_TABLES:
        if folder.has(table.folder):
            table.register_view(spark, output_dir)
    for job in INCREMENTAL_JOBS:
        if folder.has(job.name):
            job(spark, output_dir).result().createOrReplaceTempView(job.name)
    for job in STREAM_JOBS:
        if folder.has(job.name):
            job(spark, None, output_dir).result().createOrReplaceTempView(job.name)
