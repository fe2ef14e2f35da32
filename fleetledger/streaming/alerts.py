"""Streaming alerts for double-booked vehicles."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds

from fleetledger.operators.intervals import (
    count_known_overlaps,
    find_overlap_candidates,
)
from fleetledger.operators.skew import find_hot_keys
from fleetledger.plans.facts import select_positive_duration_rentals, parse_rentals
from fleetledger.sources.merge_table import (
    Batch,
    MergeTable,
    partition_by_period,
    partition_by_span,
)
from fleetledger.sources.workspace import staged
from fleetledger.streaming.base import MergingStreamJob

_BOOKING_KEYS = ["vehicle_id", "start_s", "end_s"]
_BOOKING_SCHEMA = "vehicle_id string, start_s bigint, end_s bigint"


class DoubleBookingAlerts(MergingStreamJob):
    """Emit one alert per booking that, on arrival, overlaps a known booking of the same vehicle.

    Batches must contain complete uploads and arrive in upload order, which makes alerts immutable.
    Only limit the batch size if each upload is a single file.
    """

    name = "stream_double_booking_alerts"

    @cached_property
    def alerts(self) -> MergeTable:
        schema = f"{_BOOKING_SCHEMA}, known_at timestamp, overlaps bigint"
        partition_expr = partition_by_period("unix_seconds(known_at)")
        return MergeTable(self.spark, self.path("alerts"), schema, partition_expr)

    @cached_property
    def bookings(self) -> MergeTable:
        """State table of all bookings so far. Each batch reads only partitions it may overlap."""
        partition_expr = partition_by_span("start_s", "end_s")
        return MergeTable(
            self.spark, self.path("bookings"), _BOOKING_SCHEMA, partition_expr
        )

    def stream(self) -> DataFrame:
        return select_positive_duration_rentals(
            parse_rentals(self.uploads()), "vehicle_id", also=("uploaded_at",)
        )

    def merge(self, batch: Batch, batch_df: DataFrame) -> None:
        partitions = self.bookings.partitions_meeting(batch_df, "start_s", "end_s")
        existing_df = self.bookings.read(partitions, near=batch_df.select("vehicle_id"))
        # The order of existing bookings no longer matters, so they share a sentinel timestamp.
        min_timestamp = expr("timestamp'0001-01-01 00:00:00Z'")
        combined_df = batch_df.unionByName(
            existing_df.withColumn("uploaded_at", min_timestamp)
        )
        hot_keys = find_hot_keys(combined_df, "vehicle_id")
        first_seen_df = (
            hot_keys.gather(combined_df)
            .groupBy(*_BOOKING_KEYS)
            .agg(F.min("uploaded_at").alias("known_at"))
        )
        with staged(
            find_overlap_candidates(first_seen_df, ["vehicle_id"], hot_keys)
        ) as candidates_df:
            overlaps_df = count_known_overlaps(
                candidates_df, ["vehicle_id"], "known_at", hot_keys
            )
            is_new = col("known_at") > min_timestamp
            self.alerts.merge(batch, overlaps_df.filter(is_new & (col("overlaps") > 1)))
        self.bookings.merge(batch, batch_df.select(*_BOOKING_KEYS).distinct())

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "vehicle_id",
            timestamp_seconds("start_s").alias("start_time"),
            timestamp_seconds("end_s").alias("end_time"),
            col("known_at").alias("alerted_at"),
            (col("overlaps") - 1).alias("conflicts"),
        )
