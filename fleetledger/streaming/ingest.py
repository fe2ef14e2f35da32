"""Streaming jobs for row-level ingestion and deduplication of rentals."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from fleetledger.datasets import RENTALS
from fleetledger.functions.parsing import parse_epoch_seconds
from fleetledger.functions.times import hours
from fleetledger.plans.facts import ID_COLUMNS, parse_rentals
from fleetledger.sources.merge_table import Batch, MergeTable, partition_by_period
from fleetledger.streaming.base import MergingStreamJob, StreamJob


class RentalIngest(StreamJob):
    """Parse each uploaded rental and append it to a Parquet fact table exactly once."""

    name = "stream_rentals"
    schema = (
        "transaction_id string, user_id string, vehicle_id string, pickup_location int, "
        "dropoff_location_id int, start_time timestamp, end_time timestamp, total_amount double, "
        "rental_duration_hours double, rental_date date"
    )

    def stream(self) -> DataFrame:
        return parse_rentals(self.uploads()).select(
            *ID_COLUMNS,
            "pickup_location",
            "dropoff_location_id",
            timestamp_seconds("start_s").alias("start_time"),
            timestamp_seconds("end_s").alias("end_time"),
            col("amount").cast("double").alias("total_amount"),
            hours("duration_s").alias("rental_duration_hours"),
            "rental_date",
        )

    def writer(self) -> DataStreamWriter:
        return (
            self.stream()
            .writeStream.format("parquet")
            .option("path", self.path("rentals"))
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path("rentals"))


class ResendFilter(MergingStreamJob):
    """Deduplicate rental records: drop exact duplicates, however late, and keep corrections."""

    name = "stream_first_reports"

    @cached_property
    def reports(self) -> MergeTable:
        """Deduplicated records, partitioned by the period of their start time.

        Duplicates share a start time, so a batch only reads the partitions of its own rows.
        """
        schema = f"{RENTALS.text_schema}, first_uploaded_at timestamp, start_s bigint"
        return MergeTable(
            self.spark, self.path("reports"), schema, partition_by_period("start_s")
        )

    def stream(self) -> DataFrame:
        return self.uploads()

    def merge(self, batch: Batch, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumn(
            "start_s", parse_epoch_seconds("rental_start_time")
        )
        existing_df = self.reports.read(
            self.reports.partitions_of(incoming_df), batch_df.drop("uploaded_at")
        )
        deduplicated_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*RENTALS.columns, "start_s")
            .agg(
                count("first_uploaded_at").alias("passed"),
                F.min("uploaded_at").alias("first_uploaded_at"),
            )
        )
        self.reports.merge(
            batch, deduplicated_df.filter(col("passed") == 0).drop("passed")
        )

    def result(self) -> DataFrame:
        return self.reports.read().drop("start_s")
