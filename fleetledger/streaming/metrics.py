"""Streaming jobs that maintain running totals by day and by location."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetledger.datasets import RENTALS, VEHICLES
from fleetledger.functions.exact import TOTAL_TYPE
from fleetledger.functions.times import SECONDS_PER_DAY
from fleetledger.jobs.incremental import quarantine_table
from fleetledger.operators.totals import TOTALS_SCHEMA, merge_totals, aggregate_rentals
from fleetledger.plans import marts
from fleetledger.plans.facts import select_non_null_rentals, parse_rentals
from fleetledger.sources.merge_table import (
    NUM_BUCKETS,
    Batch,
    MergeTable,
    partition_by_hash,
    partition_by_period,
)
from fleetledger.sources.uploads import read_uploads
from fleetledger.sources.workspace import session_setting, run_concurrently, staged
from fleetledger.streaming.base import MergingStreamJob

_LOCATION_TYPE_KEYS = ("pickup_location", "vehicle_type")
_WINDOW_KEYS = ("pickup_location", "window_start")


class LiveDailyMetrics(MergingStreamJob):
    """Rental count and revenue per start date. State is one row per date, so Spark's state store suffices."""

    name = "stream_daily_metrics"

    @cached_property
    def days(self) -> MergeTable:
        schema = f"rental_date date, daily_transaction_count bigint, daily_revenue {TOTAL_TYPE}"
        return MergeTable(
            self.spark,
            self.path("days"),
            schema,
            combine=_get_latest_daily_totals,
            max_layers=1,
        )

    def stream(self) -> DataFrame:
        return (
            parse_rentals(self.uploads())
            .groupBy("rental_date")
            .agg(
                count("*").alias("daily_transaction_count"),
                F.sum("amount").alias("daily_revenue"),
            )
        )

    def writer(self) -> DataStreamWriter:
        return super().writer().outputMode("update")

    def start(self, every: str | None = None) -> StreamingQuery:
        # Spark creates one state store per shuffle partition, and a few are enough for all dates.
        with session_setting(self.spark, "spark.sql.shuffle.partitions", "2"):
            return super().start(every)

    def merge(self, batch: Batch, rows: DataFrame) -> None:
        self.days.merge(batch, rows)

    def result(self) -> DataFrame:
        return marts.select_daily_metrics(self.days.read())


def _get_latest_daily_totals(days: DataFrame) -> DataFrame:
    """Return the latest running total for each date, identified by the highest rental count."""
    return days.groupBy("rental_date").agg(
        F.max("daily_transaction_count").alias("daily_transaction_count"),
        max_by("daily_revenue", "daily_transaction_count").alias("daily_revenue"),
    )


class LiveLocationMetrics(MergingStreamJob):
    """Streaming version of the location mart's metrics, without the label columns.

    The distinct vehicle count is exact: a table tracks the (location, vehicle) pairs seen so far,
    so a vehicle is counted only on its first rental at a location.
    """

    name = "stream_vehicle_location_metrics"
    buckets = NUM_BUCKETS
    _PAIR = ["pickup_location", "vehicle_id"]

    @cached_property
    def totals(self) -> MergeTable:
        schema = f"pickup_location int, vehicle_type string, {TOTALS_SCHEMA}, vehicles bigint"
        path = self.path("totals")
        return MergeTable(
            self.spark,
            path,
            schema,
            combine=_aggregate_by_vehicle_type,
            keys=_LOCATION_TYPE_KEYS,
        )

    @cached_property
    def pairs(self) -> MergeTable:
        schema = "pickup_location int, vehicle_id string"
        partition = partition_by_hash("vehicle_id", self.buckets)
        return MergeTable(self.spark, self.path("pairs"), schema, partition)

    def stream(self) -> DataFrame:
        return parse_rentals(self.uploads()).select(*self._PAIR, "amount", "duration_s")

    def merge(self, batch: Batch, rows: DataFrame) -> None:
        combined_df = rows.withColumn("is_rental", lit(True)).unionByName(
            self.pairs.read(near=rows.select(*self._PAIR)), allowMissingColumns=True
        )
        is_new_pair = bool_and(isnotnull("is_rental") & isnotnull("vehicle_id"))
        pair_totals = aggregate_rentals(
            combined_df,
            self._PAIR,
            is_new_pair.cast("long").alias("vehicles"),
            counted="is_rental",
        )
        vehicles = read_uploads(self.spark, self.input_dir, VEHICLES)
        with staged(pair_totals.filter(col("rentals") > 0)) as batch_totals:
            self.totals.merge(
                batch,
                _aggregate_by_vehicle_type(
                    marts.with_vehicle_types(batch_totals, vehicles)
                ),
            )
            self.pairs.merge(
                batch, batch_totals.filter(col("vehicles") > 0).select(*self._PAIR)
            )

    def result(self) -> DataFrame:
        metric_columns = marts.location_metric_columns()
        return self.totals.read().select(
            "pickup_location", "vehicle_type", *metric_columns
        )


def _aggregate_by_vehicle_type(totals: DataFrame) -> DataFrame:
    vehicle_count = F.sum("vehicles").alias("vehicles")
    return merge_totals(totals, _LOCATION_TYPE_KEYS, vehicle_count)


class LocationDemand(MergingStreamJob):
    """Pickups and revenue per location in 24-hour windows that slide every six hours.

    Rows uploaded more than 14 days after the rental start are quarantined. Lateness is checked per
    row because a watermark would depend on batching, and one mistyped year would expire all rows.
    """

    name = "stream_location_demand"
    max_delay_s = 14 * SECONDS_PER_DAY

    @cached_property
    def windows(self) -> MergeTable:
        schema = f"pickup_location int, window_start timestamp, rentals bigint, revenue {TOTAL_TYPE}"
        partition = partition_by_period("unix_seconds(window_start)")
        return MergeTable(
            self.spark,
            self.path("windows"),
            schema,
            partition,
            _aggregate_by_window,
            _WINDOW_KEYS,
        )

    @cached_property
    def too_late(self) -> MergeTable:
        return quarantine_table(self.spark, self.path("too_late"))

    def stream(self) -> DataFrame:
        rentals = parse_rentals(self.uploads(), struct(*RENTALS.columns).alias("text"))
        extra_columns = ("amount", "uploaded_at", "text")
        return select_non_null_rentals(
            rentals, "pickup_location", "start_s", also=extra_columns
        )

    def merge(self, batch: Batch, rows: DataFrame) -> None:
        is_late = col("uploaded_at") > timestamp_seconds(
            col("start_s") + self.max_delay_s
        )
        window = F.window(timestamp_seconds("start_s"), "24 hours", "6 hours")
        pickups = rows.filter(~is_late).select(
            "pickup_location",
            window["start"].alias("window_start"),
            lit(1).alias("rentals"),
            col("amount").alias("revenue"),
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.merge(batch, _aggregate_by_window(pickups)),
            lambda: self.too_late.merge(
                batch, rows.filter(is_late).select("text.*", "uploaded_at")
            ),
        )

    def result(self) -> DataFrame:
        return self.windows.read().withColumn("revenue", col("revenue").cast("double"))


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW_KEYS).agg(
        F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")
    )
