"""Drill-down queries that expose each step from upload to report, for debugging metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    spark_partition_id,
)

from fleetledger.datasets import LOCATIONS, RENTALS, USERS, VEHICLES
from fleetledger.functions.exact import safe_divide, round_total
from fleetledger.functions.parsing import (
    parse_amount,
    parse_epoch_seconds,
    parse_location_key,
)
from fleetledger.functions.times import hours, calendar_days_between
from fleetledger.jobs.crawl import crawl
from fleetledger.jobs.marts import (
    DAILY_MART,
    DURATION_MART,
    LOCATION_MART,
    SITE_MART,
    city_job,
)
from fleetledger.operators.ranking import add_row_number, top_k
from fleetledger.operators.totals import amount_range, aggregate_rentals
from fleetledger.plans import marts, reports
from fleetledger.queries import compute_mart, read_rentals, stage_marts
from fleetledger.sources.storage import join
from fleetledger.sources.tables import export_result, read_result
from fleetledger.sources.uploads import read_uploads
from fleetledger.sources.workspace import create_output_folder

TYPE_SHARES_SQL = """
WITH counts AS (
    SELECT state, vehicle_type, CAST(sum(total_transactions) AS BIGINT) AS rentals
    FROM vlm_vehicle_location_metrics
    GROUP BY state, vehicle_type
)
SELECT *, rentals / sum(rentals) OVER (PARTITION BY state) AS share_of_state
FROM counts
"""


def amounts_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's raw and parsed amount."""
    amount = parse_amount("total_amount").cast("double").alias("amount")
    return read_uploads(spark, data_dir, RENTALS).select(
        "transaction_id", "total_amount", amount
    )


def location_keys_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's raw pickup location and its parsed integer join key."""
    key = parse_location_key("pickup_location").alias("location_id")
    return read_uploads(spark, data_dir, RENTALS).select(
        "transaction_id", "pickup_location", key
    )


def vehicle_keys_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded vehicle's join key as a string, regardless of its source data type."""
    return read_uploads(spark, data_dir, VEHICLES).select("vehicle_id", "vehicle_type")


def times_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's raw timestamps and their values in epoch seconds."""
    return read_uploads(spark, data_dir, RENTALS).select(
        "transaction_id",
        "rental_start_time",
        "rental_end_time",
        parse_epoch_seconds("rental_start_time").alias("start_s"),
        parse_epoch_seconds("rental_end_time").alias("end_s"),
    )


def _select_rental_columns(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return read_rentals(spark, data_dir).select("transaction_id", *columns)


def rental_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's duration in fractional hours."""
    return _select_rental_columns(
        spark, data_dir, hours("duration_s").alias("rental_duration_hours")
    )


def rental_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in calendar days between each rental's start and end."""
    return _select_rental_columns(
        spark, data_dir, calendar_days_between("start_s", "end_s").alias("rental_days")
    )


def rental_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each rental is attributed to in the daily mart."""
    return _select_rental_columns(spark, data_dir, col("rental_date"))


def rounded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each rental's amount to the cent, using the same rule as the marts."""
    return _select_rental_columns(
        spark, data_dir, round_total("amount").alias("rounded_amount")
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded vehicle with its daily rate."""
    rate = parse_amount("daily_rate").cast("double").alias("list_rate")
    return read_uploads(spark, data_dir, VEHICLES).select(
        "vehicle_id", "make", "model", rate
    )


def _read_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return aggregate_rentals(read_rentals(spark, data_dir), keys)


def _select_volume(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.select(*keys, "rentals", col("revenue").cast("double"))


def volume_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals and revenue per vehicle and matching type; the type is null if unmatched."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    enriched = marts.with_vehicle_types(
        _read_totals(spark, data_dir, "vehicle_id"), vehicles
    )
    return _select_volume(enriched, "vehicle_id", "vehicle_type")


def volume_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals and unrounded revenue per renter and matching profile."""
    users = read_uploads(spark, data_dir, USERS)
    return _select_volume(
        marts.with_profiles(_read_totals(spark, data_dir, "user_id"), users),
        *marts.PROFILE_COLUMNS
    )


def volume_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals and revenue per pickup location and matching set of dimension labels."""
    locations = read_uploads(spark, data_dir, LOCATIONS)
    enriched = marts.with_location_labels(
        _read_totals(spark, data_dir, "pickup_location"), locations
    )
    return _select_volume(enriched, "pickup_location", *marts.LOCATION_LABEL_COLUMNS)


def matched_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the rentals that feed the city mart, including null transaction IDs."""
    dimensions = (
        read_uploads(spark, data_dir, dataset) for dataset in (VEHICLES, LOCATIONS)
    )
    matched = marts.matched_totals(read_rentals(spark, data_dir), *dimensions)
    return _select_volume(matched, "pickup_location", "city", "vehicle_type")


def volume_by_location_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals and revenue per pickup location and date, before any dimension joins."""
    keys = ("pickup_location", "rental_date")
    return _select_volume(_read_totals(spark, data_dir, *keys), *keys)


def _select_daily_totals(
    spark: SparkSession, data_dir: str, *metrics: Column
) -> DataFrame:
    return _read_totals(spark, data_dir, "rental_date").select("rental_date", *metrics)


def daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and rental hours, without join fan-out from duplicate users."""
    metrics = col("revenue").cast("double"), hours("rented_s").alias("rental_hours")
    return _select_daily_totals(spark, data_dir, *metrics)


def daily_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rental rows per day, including those with a null amount."""
    return _select_daily_totals(spark, data_dir, col("rentals"))


def daily_identified_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rental rows with a non-null transaction ID per day."""
    totals = aggregate_rentals(
        read_rentals(spark, data_dir), ["rental_date"], counted="transaction_id"
    )
    return totals.select("rental_date", "rentals")


def daily_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount per day, ignoring missing and unparseable values."""
    return _select_daily_totals(
        spark, data_dir, safe_divide("revenue", "amounts").alias("avg_transaction")
    )


def daily_largest_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum charge per day, to help spot data entry errors."""
    return _select_daily_totals(spark, data_dir, *amount_range()).drop(
        "min_transaction"
    )


def daily_smallest_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum charge per day, to help spot refunds."""
    return _select_daily_totals(spark, data_dir, *amount_range()).drop(
        "max_transaction"
    )


def daily_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct vehicles picked up each day."""
    vehicle_count = count_distinct("vehicle_id").alias("unique_vehicles")
    return read_rentals(spark, data_dir).groupBy("rental_date").agg(vehicle_count)


def rental_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals sorted by start time, with nulls last."""
    rentals = _select_rental_columns(spark, data_dir, col("start_s"))
    sort_keys = map(asc_nulls_last, ["start_s", "transaction_id"])
    # Sorting by partition ID last lets duplicate rows spread across tasks, which reduces skew.
    return rentals.orderBy(*sort_keys, spark_partition_id())


def largest_charges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rentals by amount."""
    charges = _select_rental_columns(spark, data_dir, col("amount").cast("double"))
    return top_k(charges, k, "amount", ["transaction_id"])


def revenue_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the location mart's published revenue by vehicle type."""
    mart = compute_mart(spark, data_dir, LOCATION_MART)
    return reports.roll_up_metric(
        mart, ["vehicle_type"], "total_revenue", "total_revenue"
    )


def vehicle_type_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mart rows within each location by descending revenue."""
    tiebreakers = ["vehicle_type", "location_name"]
    mart = compute_mart(spark, data_dir, LOCATION_MART)
    df = mart.select("pickup_location", *tiebreakers, "total_revenue")
    return add_row_number(df, ["pickup_location"], "total_revenue", tiebreakers)


def best_earning_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle type with the highest revenue at each location."""
    return vehicle_type_places(spark, data_dir).filter(col("place") == 1).drop("place")


def vehicle_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle type's share of rentals per state, using SQL on the registered mart."""
    stage_marts(spark, data_dir, LOCATION_MART)
    return spark.sql(TYPE_SHARES_SQL)


def stored_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-location metrics to Parquet and read them back."""
    return SITE_MART.table.read(spark, stage_marts(spark, data_dir, SITE_MART))


def stored_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city mart and read it back from its partition directories."""
    return city_job(spark, data_dir, create_output_folder(spark))


def registered_type_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the durations per vehicle type, crawl the output and read the registered view."""
    mart_dir = join(
        stage_marts(spark, data_dir, DURATION_MART), DURATION_MART.table.folder
    )
    [view_name] = crawl(spark, {"crawled_type_durations": mart_dir}, in_catalog=False)
    return spark.table(view_name)


def exported_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily trend to CSV and read it back."""
    trend = reports.daily_trend(compute_mart(spark, data_dir, DAILY_MART))
    path = export_result(trend, create_output_folder(spark), "daily_trend")
    return read_result(spark, path, trend.schema)
