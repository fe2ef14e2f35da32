"""Fleet usage metrics: performance, utilization, overlapping bookings and idle time."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    greatest,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    timestamp_seconds,
    when,
)

from fleetledger.functions.exact import coalesce_zero
from fleetledger.functions.times import hours, utc_date
from fleetledger.operators.intervals import (
    count_overlaps,
    covered_seconds_by_month,
    find_overlap_candidates,
    peak_concurrency,
)
from fleetledger.operators.joins import lookup
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.ranking import compute_rank_counts
from fleetledger.operators.skew import find_hot_keys
from fleetledger.operators.totals import aggregate_rentals
from fleetledger.operators.versions import get_latest_records, get_max_row_per_key
from fleetledger.plans.facts import select_positive_duration_rentals


def vehicle_metrics(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute metrics and revenue rank within type for all ``vehicles``, including idle ones."""
    totals = aggregate_rentals(
        rentals,
        ["vehicle_id"],
        count_distinct("user_id").alias("users"),
        F.max("rental_date").alias("last_rental_date"),
    )
    # Idle vehicles are unranked, so use their ids as the join key to avoid skew. Uploaded values
    # are never empty strings, so "" is a safe sentinel join key for a null vehicle type.
    rank_key = coalesce(
        when(isnull("revenue"), col("vehicle_id")), "vehicle_type", lit("")
    )
    metrics = select_with_barrier(
        get_latest_records(vehicles, "vehicle_id").join(totals, "vehicle_id", "left"),
        "vehicle_id",
        "vehicle_type",
        "make",
        "model",
        coalesce_zero("rentals").alias("total_transactions"),
        coalesce_zero("users").alias("unique_users"),
        col("revenue").alias("total_revenue"),
        hours("rented_s").alias("total_rental_hours"),
        "last_rental_date",
        rank_key.alias("peers"),
    )
    ranks = compute_rank_counts(metrics, ["peers"], "total_revenue").select(
        "peers", "total_revenue", (col("above") + 1).alias("revenue_rank")
    )
    return (
        lookup(metrics, ranks, ["peers", "total_revenue"])
        .withColumn("total_revenue", col("total_revenue").cast("double"))
        .select(*metrics.columns, "revenue_rank")
        .drop("peers")
    )


def fleet_on_hand(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the vehicles in the dimension table by type and last drop-off location.

    The location is null for vehicles that were never rented or whose last drop-off is unknown.
    """
    trips = select_positive_duration_rentals(
        rentals, "vehicle_id", also=("dropoff_location_id",)
    )
    last_trips = get_max_row_per_key(
        trips, ["vehicle_id"], ["end_s", "dropoff_location_id"]
    )
    return (
        get_latest_records(vehicles, "vehicle_id")
        .join(last_trips, "vehicle_id", "left")
        .groupBy(col("dropoff_location_id").alias("location_id"), "vehicle_type")
        .agg(
            count("*").alias("vehicles"),
            count_if(isnull("end_s")).alias("never_rented"),
            utc_date(F.min("end_s")).alias("longest_idle_since"),
        )
    )


def fleet_utilization(rentals: DataFrame) -> DataFrame:
    """Compute the fraction of each month a vehicle was rented, counting overlapping time once."""
    hot_keys = find_hot_keys(rentals, "vehicle_id")
    coverage = covered_seconds_by_month(
        select_positive_duration_rentals(rentals, "vehicle_id"),
        ["vehicle_id"],
        hot_keys,
    )
    month_hours = dayofmonth(last_day("month_start")) * 24
    return coverage.select(
        "vehicle_id",
        "month_start",
        hours("covered_s").alias("rented_hours"),
        (hours("covered_s") / month_hours).alias("utilization"),
    )


def double_bookings(rentals: DataFrame) -> DataFrame:
    """Find overlapping bookings per vehicle, after deduplicating rows with identical times."""
    hot_keys = find_hot_keys(rentals, "vehicle_id")
    bookings = hot_keys.gather(
        select_positive_duration_rentals(rentals, "vehicle_id")
    ).distinct()
    return (
        count_overlaps(
            find_overlap_candidates(bookings, ["vehicle_id"], hot_keys),
            ["vehicle_id"],
            hot_keys,
        )
        .filter(col("overlaps") > 1)
        .select(
            "vehicle_id",
            timestamp_seconds("start_s").alias("start_time"),
            timestamp_seconds("end_s").alias("end_time"),
            (col("overlaps") - 1).alias("overlapping_bookings"),
        )
    )


def peak_concurrent_rentals(rentals: DataFrame) -> DataFrame:
    """Find each location's peak concurrency (its required fleet size) and when it first occurs."""
    peaks = peak_concurrency(
        select_positive_duration_rentals(rentals, "pickup_location"),
        ["pickup_location"],
    )
    return peaks.select(
        "pickup_location",
        col("spans").alias("rentals"),
        col("peak").alias("peak_rentals"),
        timestamp_seconds("peak_s").alias("first_peak_time"),
    )


def vehicle_turnaround(rentals: DataFrame) -> DataFrame:
    """Compute each vehicle's idle time and relocation count between consecutive trips.

    Trips for a hot key, such as a placeholder id, are sequenced within each start hour and then
    across hours, so they are never sorted in a single task.
    """
    hot_keys = find_hot_keys(rentals, "vehicle_id")
    trips = select_positive_duration_rentals(
        rentals, "vehicle_id", also=("pickup_location", "dropoff_location_id")
    )
    hour_window = Window.partitionBy("vehicle_id", "hour").orderBy(
        *map(
            asc_nulls_last,
            ["start_s", "end_s", "pickup_location", "dropoff_location_id"],
        )
    )
    is_first = lag("start_s").over(hour_window).isNull()
    is_last = lead("start_s").over(hour_window).isNull()
    partial_aggregates = (
        hot_keys.gather(trips)
        .distinct()
        .withColumn("hour", hot_keys.hour_slice("start_s"))
        .select(
            "*",
            is_first.alias("first"),
            is_last.alias("last"),
            *_next_trip_columns(hour_window),
        )
        .groupBy("vehicle_id", "hour")
        .agg(
            F.min("start_s").alias("start_s"),
            *(
                F.max(when(col(boundary_flag), col(name))).alias(name)
                for boundary_flag, name in [
                    ("first", "pickup_location"),
                    ("last", "end_s"),
                    ("last", "dropoff_location_id"),
                ]
            ),
            count("*").alias("trips"),
            F.sum("idle_s").alias("inner_idle_s"),
            F.max("idle_s").alias("inner_longest_s"),
            count_if("moved").alias("inner_moves"),
        )
    )
    vehicle_totals = (
        partial_aggregates.select(
            "*", *_next_trip_columns(Window.partitionBy("vehicle_id").orderBy("hour"))
        )
        .groupBy("vehicle_id")
        .agg(
            (F.sum("trips") - 1).alias("turnarounds"),
            F.sum(coalesce_zero("inner_idle_s") + coalesce_zero("idle_s")).alias(
                "idle_s"
            ),
            F.max(greatest("inner_longest_s", "idle_s")).alias("longest_s"),
            (F.sum("inner_moves") + count_if("moved")).alias("relocations"),
        )
    )
    return vehicle_totals.filter(col("turnarounds") > 0).select(
        "vehicle_id",
        "turnarounds",
        (hours("idle_s") / col("turnarounds")).alias("avg_idle_hours"),
        hours("longest_s").alias("max_idle_hours"),
        "relocations",
    )


def _next_trip_columns(window: WindowSpec) -> list[Column]:
    """Return the idle time before the next trip (``idle_s``) and a relocation flag (``moved``)."""
    gap = lead("start_s").over(window) - col("end_s")
    is_relocated = lead("pickup_location").over(window) != col("dropoff_location_id")
    return [
        when(gap < 0, 0).otherwise(gap).alias("idle_s"),
        is_relocated.alias("moved"),
    ]
