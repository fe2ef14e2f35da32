"""Fleet, location, revenue, renter and data quality analyses."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.datasets import DATASETS, LOCATIONS, RENTALS, USERS, VEHICLES
from fleetledger.jobs.marts import CORE_MARTS, DURATION_MART, SITE_MART
from fleetledger.jobs.reports import reconcile_marts
from fleetledger.models import segments
from fleetledger.plans import (
    accounts,
    corrections,
    estimates,
    files,
    fleet,
    network,
    quality,
    renters,
    revenue,
)
from fleetledger.queries import compute_mart, read_rentals, stage_marts
from fleetledger.sources.uploads import read_uploads, read_whole_files


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, rentals, vehicles and rental days per pickup location."""
    return compute_mart(spark, data_dir, SITE_MART)


def vehicle_type_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and total rental hours per vehicle type."""
    return compute_mart(spark, data_dir, DURATION_MART)


def vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each vehicle in the dimension, ranked by revenue within its type."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    return fleet.vehicle_metrics(read_rentals(spark, data_dir), vehicles)


def fleet_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the vehicles in the dimension by type and latest drop-off location."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    return fleet.fleet_on_hand(read_rentals(spark, data_dir), vehicles)


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month that each vehicle was rented."""
    return fleet.fleet_utilization(read_rentals(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings that overlap another booking of the same vehicle."""
    return fleet.double_bookings(read_rentals(spark, data_dir))


def peak_concurrent_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of concurrent rentals per pickup location."""
    return fleet.peak_concurrent_rentals(read_rentals(spark, data_dir))


def vehicle_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's idle time and relocations between rentals."""
    return fleet.vehicle_turnaround(read_rentals(spark, data_dir))


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location, hour and weekday."""
    return network.demand_by_weekday_hour(read_rentals(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high or low pickup counts for each location."""
    return network.demand_anomalies(read_rentals(spark, data_dir))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rentals, revenue and duration per (pickup, drop-off) location pair."""
    return network.route_flows(read_rentals(spark, data_dir))


def location_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative net vehicle flow per location."""
    return network.location_vehicle_balance(read_rentals(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan vehicle transfers from surplus to deficit locations within each state."""
    locations = read_uploads(spark, data_dir, LOCATIONS)
    return network.rebalancing_plan(read_rentals(spark, data_dir), locations)


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the long-run fleet distribution resulting from one-way rentals."""
    return network.location_flow_rank(read_rentals(spark, data_dir))


def location_fleet_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of locations that regularly exchange vehicles."""
    return network.location_fleet_pools(read_rentals(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, rentals, users and vehicles from location level to the grand total."""
    locations = read_uploads(spark, data_dir, LOCATIONS)
    return revenue.revenue_rollup(read_rentals(spark, data_dir), locations)


def location_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per location with rolling and year-to-date totals."""
    return revenue.location_rolling_revenue(read_rentals(spark, data_dir))


def monthly_location_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, growth and rank per location."""
    return revenue.monthly_location_growth(read_rentals(spark, data_dir))


def earned_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, prorating each rental's amount over its duration."""
    return revenue.earned_revenue_by_day(read_rentals(spark, data_dir))


def rate_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged revenue with list prices, by vehicle type and month."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    return revenue.rate_realization(read_rentals(spark, data_dir), vehicles)


def suspect_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds, free rentals and charges above four times the list price."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    return revenue.suspect_charges(read_rentals(spark, data_dir), vehicles)


def rental_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected transactions and what changed in each."""
    return corrections.rental_corrections(read_uploads(spark, data_dir, RENTALS))


def net_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rentals and revenue with and without duplicate and superseded records."""
    return corrections.net_daily_metrics(read_uploads(spark, data_dir, RENTALS))


def net_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the location mart from deduplicated inputs."""
    tables = (
        read_uploads(spark, data_dir, dataset)
        for dataset in (RENTALS, VEHICLES, LOCATIONS)
    )
    return corrections.net_location_metrics(*tables)


def user_rental_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's active days, the gaps between them and the most frequent location."""
    return renters.user_rental_frequency(read_rentals(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each renter from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return renters.user_rfm_scores(read_rentals(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from each percentile of renters."""
    return renters.spend_concentration(read_rentals(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renters into five segments by rental frequency, duration and price."""
    return segments.user_segments(read_rentals(spark, data_dir))


def monthly_renter_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed renters per month."""
    return renters.monthly_renter_flow(read_rentals(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signup cohort that rents in each subsequent month."""
    users = read_uploads(spark, data_dir, USERS)
    return renters.signup_cohort_retention(read_rentals(spark, data_dir), users)


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered users who have never rented or have not rented for 180 days."""
    users = read_uploads(spark, data_dir, USERS)
    return renters.dormant_users(read_rentals(spark, data_dir), users)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new renters and of daily, 7-day and 30-day active renters per day."""
    return renters.rolling_active_users(read_rentals(spark, data_dir))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts linked by shared email addresses, with totals for each group."""
    users = read_uploads(spark, data_dir, USERS)
    return accounts.linked_user_accounts(read_rentals(spark, data_dir), users)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct renters per location over the trailing 30 days."""
    return estimates.approx_active_users(read_rentals(spark, data_dir))


def approx_rental_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount and duration percentiles per location."""
    return estimates.approx_rental_percentiles(read_rentals(spark, data_dir))


def approx_frequent_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active renters with their estimated rental counts."""
    return estimates.approx_frequent_renters(read_rentals(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restatements of previously reported rentals and revenue at each month-end close."""
    return corrections.revenue_restatements(read_uploads(spark, data_dir, RENTALS))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate dimension keys and the rentals they affect."""
    vehicles = read_uploads(spark, data_dir, VEHICLES)
    users = read_uploads(spark, data_dir, USERS)
    locations = read_uploads(spark, data_dir, LOCATIONS)
    return quality.dimension_key_audit(
        read_rentals(spark, data_dir), vehicles, users, locations
    )


def late_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and resent rentals per upload date."""
    return quality.late_upload_report(read_rentals(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, distinct and unparseable values in every uploaded column."""
    tables = {
        dataset: read_uploads(spark, data_dir, dataset, ()) for dataset in DATASETS
    }
    return quality.column_profile(tables)


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each uploaded file."""
    return files.check_headers(read_whole_files(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the three core marts and reconcile their totals against the source rentals."""
    stage_marts(spark, data_dir, *CORE_MARTS)
    return reconcile_marts(spark, data_dir)
