"""KPI marts: revenue, volume and duration by location, vehicle type, user and day.

All rental rows are counted, including duplicates and negative values, and null keys form their
own groups. A rental is counted once per matching dimension row, so duplicate keys inflate the
metrics through join fan-out; ``quality.dimension_key_audit`` reports those keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from fleetledger.functions.exact import safe_divide, rounded_ratio
from fleetledger.functions.times import calendar_days_between
from fleetledger.operators.joins import count_occurrences, salted_left_join
from fleetledger.operators.key_filter import MAY_MATCH, mark_possible_matches
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.skew import find_hot_keys
from fleetledger.operators.totals import (
    amount_range,
    mean_amount,
    mean_hours,
    merge_totals,
    aggregate_rentals,
    scale_totals,
    total_amount,
    total_hours,
)
from fleetledger.plans.facts import parse_locations

LOCATION_LABEL_COLUMNS = ("location_name", "city", "state")
PROFILE_COLUMNS = ("user_id", "first_name", "last_name", "email")


def with_vehicle_types(
    totals: DataFrame, vehicles: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``vehicle_type`` on ``vehicle_id``, scaling totals by the matching row count."""
    type_counts = count_occurrences(vehicles, "vehicle_id", "vehicle_type")
    joined = salted_left_join(
        totals, type_counts, find_hot_keys(vehicles, "vehicle_id")
    )
    return scale_totals(joined.dropna(subset=["copies"]) if how == "inner" else joined)


def with_profiles(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Join names and emails on ``user_id``, scaling totals by the matching row count."""
    profile_counts = count_occurrences(users, *PROFILE_COLUMNS)
    return scale_totals(
        salted_left_join(totals, profile_counts, find_hot_keys(users, "user_id"))
    )


def with_location_labels(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join location labels on ``pickup_location``, with one row per matching location row."""
    labels = parse_locations(locations).select(
        col("location_id").alias("pickup_location"), *LOCATION_LABEL_COLUMNS
    )
    return salted_left_join(metrics, labels, find_hot_keys(labels, "pickup_location"))


def location_metric_columns() -> list[Column]:
    """Return the location mart's metric columns, for totals that include a ``vehicles`` count."""
    return [
        *_revenue_and_fleet_columns(),
        mean_hours().alias("avg_rental_duration_hours"),
        total_hours().alias("total_rental_hours"),
    ]


def _revenue_and_fleet_columns() -> list[Column]:
    return [
        total_amount().alias("total_revenue"),
        col("rentals").alias("total_transactions"),
        mean_amount().alias("avg_transaction"),
        *amount_range(),
        col("vehicles").alias("unique_vehicles_used"),
    ]


def vehicle_location_metrics(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the location mart: revenue, volume and usage per pickup location and vehicle type."""
    per_vehicle = aggregate_rentals(rentals, ["pickup_location", "vehicle_id"])
    per_type = merge_totals(
        with_vehicle_types(per_vehicle, vehicles),
        ["pickup_location", "vehicle_type"],
        count("vehicle_id").alias("vehicles"),
    )
    return with_location_labels(per_type, locations).select(
        "pickup_location",
        *LOCATION_LABEL_COLUMNS,
        "vehicle_type",
        *location_metric_columns(),
    )


def user_totals(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute exact totals for the user mart."""
    return with_profiles(aggregate_rentals(rentals, ["user_id"]), users)


def select_user_metrics(totals: DataFrame) -> DataFrame:
    """Select the user mart's columns from the output of ``user_totals``."""
    return totals.select(
        *PROFILE_COLUMNS,
        col("rentals").alias("total_transactions"),
        total_amount().alias("total_spent"),
        mean_amount().alias("avg_transaction_value"),
        *amount_range(),
        total_hours().alias("total_rental_hours"),
    )


def user_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Build the user mart: rental count, spend and hours per profile for users with rentals."""
    return select_user_metrics(user_totals(rentals, users))


def daily_totals(rentals: DataFrame, users: DataFrame, *max_columns: str) -> DataFrame:
    """Compute exact totals for the daily mart, plus the maximum of each of ``max_columns``.

    Only duplicate user ids cause join fan-out. A key filter on those ids flags their rentals
    during the scan, so all other rentals are pre-aggregated by date before the shuffle.
    """
    duplicate_users = (
        count_occurrences(users, "user_id").dropna().filter(col("copies") > 1)
    )
    max_exprs = [F.max(name).alias(name) for name in max_columns]
    subtotals = (
        mark_possible_matches(rentals, duplicate_users.select("user_id"))
        .groupBy("rental_date", when(col(MAY_MATCH), col("user_id")).alias("user_id"))
        .agg(count("*").alias("rentals"), F.sum("amount").alias("revenue"), *max_exprs)
    )
    multiplier = coalesce("copies", lit(1))
    return (
        subtotals.join(duplicate_users, "user_id", "left")
        .groupBy("rental_date")
        .agg(
            F.sum(col("rentals") * multiplier).alias("daily_transaction_count"),
            F.sum(col("revenue") * multiplier).alias("daily_revenue"),
            *max_exprs,
        )
    )


def select_daily_metrics(totals: DataFrame) -> DataFrame:
    """Convert the output of ``daily_totals`` to the daily mart's schema."""
    return totals.withColumn("daily_revenue", col("daily_revenue").cast("double"))


def daily_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Build the daily mart: rental count and unrounded revenue by rental start date."""
    return select_daily_metrics(daily_totals(rentals, users))


def matched_totals(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, counted: str = "*"
) -> DataFrame:
    """Aggregate rentals that match both dimensions by location, city and vehicle type."""
    per_vehicle = aggregate_rentals(
        rentals, ["pickup_location", "vehicle_id"], counted=counted
    )
    per_type = merge_totals(
        with_vehicle_types(per_vehicle, vehicles, "inner"),
        ["pickup_location", "vehicle_type"],
    )
    cities = count_occurrences(parse_locations(locations), "location_id", "city")
    cities = select_with_barrier(cities.dropna(subset=["location_id"]), "*")
    # With plain equality, Spark would push a null filter down to the scan and parse each key twice.
    matched = per_type.join(
        cities, col("pickup_location").eqNullSafe(col("location_id"))
    )
    return scale_totals(matched.drop("location_id"))


def city_vehicle_metrics(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the city mart: unrounded metrics for matched rentals; the count excludes null ids."""
    return matched_totals(
        rentals, vehicles, locations, counted="transaction_id"
    ).select(
        col("pickup_location").alias("pickup_location_id"),
        "city",
        "vehicle_type",
        col("revenue").cast("double").alias("total_revenue"),
        col("rentals").alias("total_transactions"),
        safe_divide("revenue", "amounts").alias("avg_transaction"),
        *amount_range(),
    )


def location_metrics(rentals: DataFrame) -> DataFrame:
    """Compute metrics per pickup location, with durations in calendar days."""
    rental_days = calendar_days_between("start_s", "end_s")
    totals = aggregate_rentals(
        rentals,
        ["pickup_location"],
        count_distinct("vehicle_id").alias("vehicles"),
        F.sum(rental_days).alias("total_rental_days"),
    )
    return totals.select(
        "pickup_location",
        *_revenue_and_fleet_columns(),
        rounded_ratio("total_rental_days", "durations").alias("avg_rental_days"),
        "total_rental_days",
    )


def vehicle_type_duration(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute mean and total rental hours per vehicle type."""
    per_vehicle = with_vehicle_types(
        aggregate_rentals(rentals, ["vehicle_id"]), vehicles
    )
    return merge_totals(per_vehicle, ["vehicle_type"]).select(
        "vehicle_type",
        mean_hours().alias("avg_rental_duration_hours"),
        total_hours().alias("total_rental_hours"),
    )
