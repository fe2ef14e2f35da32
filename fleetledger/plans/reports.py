"""Standard reports. Each reads a single mart and never scans the rentals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count

from fleetledger.functions.exact import sum_as_decimal
from fleetledger.operators.ranking import add_row_number, top_k
from fleetledger.plans.marts import LOCATION_LABEL_COLUMNS, PROFILE_COLUMNS


def roll_up_metric(
    mart: DataFrame, keys: Sequence[str], metric: str, alias: str
) -> DataFrame:
    """Sum a metric to a coarser grain, using the values as published in the mart."""
    return mart.groupBy(*keys).agg(sum_as_decimal(metric).alias(alias))


def top_revenue_locations(location_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` pickup locations by revenue, with their labels."""
    keys = ["pickup_location", *LOCATION_LABEL_COLUMNS]
    totals = roll_up_metric(location_mart, keys, "total_revenue", "total_revenue")
    return top_k(totals, k, "total_revenue", keys)


def revenue_summary(location_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` pickup locations by revenue, grouped by location key only."""
    keys = ["pickup_location"]
    return top_k(
        roll_up_metric(location_mart, keys, "total_revenue", "total_rev"),
        k,
        "total_rev",
        keys,
    )


def top_vehicle_type_per_location(location_mart: DataFrame) -> DataFrame:
    """Return the most rented vehicle type at each pickup location."""
    ranked = add_row_number(
        location_mart,
        ["pickup_location"],
        "total_transactions",
        ["vehicle_type", "location_name"],
    )
    return ranked.filter(col("place") == 1).select(
        "pickup_location", "location_name", "vehicle_type", "total_transactions"
    )


def top_rental_hours(location_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` (location, vehicle type) pairs by hours, not per-location totals."""
    tiebreakers = ["pickup_location", "vehicle_type", "location_name"]
    return top_k(location_mart, k, "total_rental_hours", tiebreakers).select(
        "pickup_location", "location_name", "vehicle_type", "total_rental_hours"
    )


def most_active_users(user_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` user profiles by rental count."""
    metrics = ["total_transactions", "total_rental_hours", "total_spent"]
    top_users = top_k(user_mart, k, "total_transactions", PROFILE_COLUMNS)
    return top_users.select("user_id", "first_name", "last_name", *metrics)


def top_spending_users(user_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` user profiles by total spend."""
    metrics = ["total_spent", "total_transactions", "total_rental_hours"]
    top_users = top_k(user_mart, k, "total_spent", PROFILE_COLUMNS)
    return top_users.select("user_id", "first_name", "last_name", *metrics)


def top_spenders_by_id(user_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` user IDs by total spend across their profiles."""
    totals = roll_up_metric(user_mart, ["user_id"], "total_spent", "total_spent")
    return top_k(totals, k, "total_spent", ["user_id"])


def daily_trend(daily_mart: DataFrame) -> DataFrame:
    """Return daily rental counts and revenue, sorted by date with nulls last."""
    daily = daily_mart.select("rental_date", "daily_transaction_count", "daily_revenue")
    return daily.orderBy(asc_nulls_last("rental_date"))


def peak_revenue_day(daily_mart: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` days by revenue."""
    daily = daily_mart.select("rental_date", "daily_revenue")
    return top_k(daily, k, "daily_revenue", ["rental_date"])


def revenue_by_city(city_mart: DataFrame) -> DataFrame:
    """Sum revenue by city. Cities with the same name in different states are combined."""
    return roll_up_metric(city_mart, ["city"], "total_revenue", "revenue")


def top_revenue_cities(city_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities by revenue."""
    return top_k(revenue_by_city(city_mart), k, "revenue", ["city"])


def most_rented_vehicle_type(city_mart: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` vehicle types by mart row count, which counts locations, not rentals."""
    counts = city_mart.groupBy("vehicle_type").agg(count("*").alias("rental_count"))
    return top_k(counts, k, "rental_count", ["vehicle_type"])
